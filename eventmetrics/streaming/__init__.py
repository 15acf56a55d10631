"""Structured Streaming ingest of landing files with marts kept current."""
