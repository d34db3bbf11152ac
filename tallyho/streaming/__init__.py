"""Structured Streaming plumbing: table sources and restart-safe sinks."""
