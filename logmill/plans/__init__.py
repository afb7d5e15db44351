"""Batch jobs that read their input from folders and write their results to folders."""
