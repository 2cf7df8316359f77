"""Structured Streaming jobs over arriving staged rows, notices, replies and files."""
