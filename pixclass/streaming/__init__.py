"""Structured Streaming jobs over landing tables, restartable from their checkpoints."""
