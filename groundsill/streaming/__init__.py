"""Structured Streaming jobs that incrementally update tables and tiles and resume from checkpoints."""
