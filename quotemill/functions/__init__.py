"""Column expressions: JSON response bodies, ISO 8601 timestamps and measure checks."""
