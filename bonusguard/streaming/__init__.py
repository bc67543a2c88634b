"""Structured Streaming jobs keeping report tables current as rows arrive."""
