"""Exceptions that jobs raise to report a clear error message instead of a Spark stack trace."""


class StayscopeError(Exception):
    """Base class for this package's exceptions."""


class SchemaError(StayscopeError):
    """An input is missing a required column or violates a key constraint."""


class MissingArtifactError(StayscopeError):
    """A stored table, model or preprocessing state is missing or incomplete."""


class TrainingDataError(StayscopeError):
    """The training data cannot be used to fit a model."""


class ConfigurationError(StayscopeError):
    """The Spark session is missing a setting that the job requires."""
