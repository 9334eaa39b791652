"""Structured Streaming jobs that incrementally update persisted results and resume after a restart."""
