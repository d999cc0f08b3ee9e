"""Structured Streaming jobs over the page-view message stream."""
