"""Incremental loading of landing folders with Structured Streaming."""
