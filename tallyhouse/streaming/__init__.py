"""Structured Streaming jobs that update metrics incrementally and resume from checkpoints on restart."""
