"""Batch jobs that write to the stored tables."""
