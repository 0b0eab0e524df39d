"""Errors that the library raises on purpose."""


class MilepostError(Exception):
    """Base class of the errors below."""


class ConfigurationError(MilepostError):
    """The session or the catalog is not set up in a way that is safe to work with."""


class MissingDatasetError(MilepostError):
    """An input is not where it should be."""


class SchemaMismatchError(MilepostError):
    """An input does not have the columns of its dataset."""


class RowCountError(MilepostError):
    """A step lost or multiplied rows."""


class StepFailedError(MilepostError):
    """A named step of a job failed. The original error is its ``__cause__``."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"{step} failed: {cause}")
        self.step = step
