"""Structured Streaming forms of the feed and book jobs."""
