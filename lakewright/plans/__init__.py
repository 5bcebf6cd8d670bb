"""Whole jobs: read tables from a folder or catalog, run operators, commit results."""
