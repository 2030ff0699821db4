"""Batch job entry points. Each job takes directory paths and reads and writes stored tables."""
