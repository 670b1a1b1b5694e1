"""Structured Streaming jobs over the landing listing."""
