"""Readers and writers: partitioned scans, report pages, export chunks, listings, delimited files, JDBC, paged endpoints."""
