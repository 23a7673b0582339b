"""Structured Streaming jobs that publish to and read from the position and gesture topics."""
