"""Structured Streaming runners, windows, stream joins and custom state."""
