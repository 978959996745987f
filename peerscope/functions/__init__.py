"""Column expressions for strings, timestamps, JSON, telemetry paths and IP addresses."""
