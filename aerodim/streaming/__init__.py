"""Continuous loads of arriving feed files with Structured Streaming."""
