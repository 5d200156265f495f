"""Structured Streaming jobs over landed sales lines."""
