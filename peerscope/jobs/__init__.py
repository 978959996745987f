"""Batch jobs that read from the given sources and write tables or reports."""
