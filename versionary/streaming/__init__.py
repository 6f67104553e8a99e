"""Structured Streaming jobs over a landing folder of roster feed files."""
