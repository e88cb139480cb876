"""Batch jobs that read files and write files or tables."""
