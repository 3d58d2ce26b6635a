"""Structured Streaming over release files."""
