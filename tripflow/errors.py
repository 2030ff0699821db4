"""Exceptions that let jobs fail fast, before corrupting data."""


class TripflowError(Exception):
    """Base class for all tripflow exceptions."""


class MissingInputError(TripflowError):
    """A required file, table or set of rows is missing."""


class SchemaError(TripflowError):
    """A file is missing columns required by its declared schema."""


class ModelError(TripflowError):
    """A model is not registered, or its stored artifact cannot be served."""


class TrainingError(TripflowError):
    """Some models failed to train. ``causes`` maps their names to errors; others are unaffected."""

    def __init__(self, causes: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {cause}" for name, cause in causes.items())
        )
        self.causes = causes


class TableInUseError(TripflowError):
    """A table is owned by another stream or job, and writing would lose or hide its rows."""


class CheckFailedError(TripflowError):
    """A job's output failed post-write validation."""
