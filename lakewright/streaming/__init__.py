"""Structured Streaming jobs that keep results current while data arrives."""
