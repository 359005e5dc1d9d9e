"""Structured Streaming jobs (collect, aggregate, hot keys) and their replay-safe sinks."""
