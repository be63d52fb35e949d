"""Structured Streaming versions of the jobs that must follow arriving feeds."""
