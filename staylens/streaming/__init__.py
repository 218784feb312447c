"""Structured Streaming versions of the first-day summaries and the feature table."""
