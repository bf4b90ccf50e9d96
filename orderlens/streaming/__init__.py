"""Structured Streaming jobs over the arriving order extract."""
