"""Structured Streaming jobs over feed files as they arrive in a delivery folder."""
