"""Structured Streaming ingest of file lines."""
