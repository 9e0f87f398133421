"""Structured Streaming jobs that keep shop reports current as rows arrive."""
