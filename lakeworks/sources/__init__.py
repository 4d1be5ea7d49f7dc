"""Typed scans, text and XML readers, and table sinks."""
