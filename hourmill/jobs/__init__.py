"""Batch jobs that write files and tables. Each is safe to interrupt and rerun."""
