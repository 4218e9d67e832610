"""Structured Streaming jobs over the core-banking change topic."""
