"""Batch and streaming Spark jobs for fitness uploads, game scores and word statistics."""

__version__ = "0.1.0"
