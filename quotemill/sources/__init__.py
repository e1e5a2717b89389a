"""Readers: the poll log, the quote provider (batch and stream) and JDBC."""
