"""Batch jobs that read input and write their results to storage."""
