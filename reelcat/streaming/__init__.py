"""Structured Streaming jobs over the ratings feed and delivered files."""
