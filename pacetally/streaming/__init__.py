"""Structured Streaming jobs, and the runner that checkpoints and supervises them."""
