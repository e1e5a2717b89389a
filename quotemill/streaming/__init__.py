"""Structured Streaming versions of ingest, de-duplication and monitoring."""
