"""Structured Streaming jobs that apply the batch operators to files as they arrive."""
