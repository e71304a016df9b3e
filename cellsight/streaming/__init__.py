"""Structured Streaming jobs over raw probe files as they land in a folder."""
