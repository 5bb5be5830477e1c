"""Exceptions raised when a job can't process its input."""


class StopwiseError(Exception):
    """Base class for all errors explicitly raised by this package."""


class ConfigurationError(StopwiseError):
    """The session configuration or the parameters are invalid for the job."""


class SchemaError(StopwiseError):
    """A declared column is missing from a table or has the wrong type."""


class ConstraintError(StopwiseError):
    """Rows violate a table constraint: a required value is null, a key is duplicated, or a record is malformed."""


class TableError(StopwiseError):
    """A stored table doesn't exist, or another writer changed it in the meantime."""


class ConvergenceError(StopwiseError):
    """An algorithm didn't converge within its iteration limit, so its result is unreliable."""


class WeightsError(StopwiseError):
    """A set of scoring weights is invalid; ``reason`` holds a short error code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason
