"""Structured Streaming jobs for extracts that arrive as a series of files."""
