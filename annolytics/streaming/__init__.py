"""Structured Streaming versions of the ingest, tokenize, count and correct jobs."""
