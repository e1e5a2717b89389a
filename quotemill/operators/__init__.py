"""Reusable DataFrame -> DataFrame steps: staging, quotes and daily values,
skew-safe sequences and ordered limits."""
