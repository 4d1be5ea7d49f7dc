"""Structured Streaming sources, live marts and sinks."""
