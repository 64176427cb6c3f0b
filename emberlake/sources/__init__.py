"""Readers for stored tables and landed feeds."""
