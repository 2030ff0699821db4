"""Generic DataFrame utilities with no trip-specific logic."""
