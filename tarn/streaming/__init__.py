"""Structured Streaming jobs that process files as they land in the raw or silver layer."""
