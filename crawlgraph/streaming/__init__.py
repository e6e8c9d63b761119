"""Structured Streaming jobs and their fault-tolerant sinks."""
