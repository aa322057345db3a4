"""Structured Streaming jobs over shop records arriving as files in a landing folder."""
