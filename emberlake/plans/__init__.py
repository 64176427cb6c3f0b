"""Whole jobs composed from operators: ingest, writes and rewrites of stored tables."""
