"""Structured Streaming jobs: continuous feed ingest and the products it keeps fresh."""
