"""Structured Streaming jobs that take each landed file exactly once."""
