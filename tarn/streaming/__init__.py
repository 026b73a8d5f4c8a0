"""Structured Streaming jobs that keep lake tables up to date and resume from checkpoints."""
