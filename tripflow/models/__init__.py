"""Training, storing, applying and evaluating the fare and duration models."""
