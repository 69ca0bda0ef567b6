"""Structured Streaming versions of the jobs that must keep up with arriving data."""
