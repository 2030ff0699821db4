"""Job run tracking and reporting."""
