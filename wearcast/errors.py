"""Exceptions that abort a job before it writes any output."""


class WearcastError(ValueError):
    """Base exception for invalid job input."""


class SchemaError(WearcastError):
    """A required column is missing or has the wrong data type."""


class ModelError(WearcastError):
    """A saved model is missing, partially written or malformed."""


class TrainingError(WearcastError):
    """A model cannot be fitted to the training data."""
