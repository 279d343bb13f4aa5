"""Structured Streaming versions of cleaning, metrics, checks and profiling."""
