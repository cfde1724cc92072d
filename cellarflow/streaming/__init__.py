"""Structured Streaming jobs over sales export files as they land in a folder."""
