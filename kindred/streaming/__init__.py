"""Structured Streaming forms of the feedback and search jobs."""
