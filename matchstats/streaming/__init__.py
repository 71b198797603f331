"""Structured Streaming jobs that keep match tables current as deliveries arrive."""
