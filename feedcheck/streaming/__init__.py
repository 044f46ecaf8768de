"""Structured Streaming jobs over delivery folders (one file per delivery date)."""
