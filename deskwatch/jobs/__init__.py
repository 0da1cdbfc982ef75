"""Batch jobs that write or repair stored tables. Each is safe to rerun."""
