"""Structured Streaming over the in-vehicle trip message feed."""
