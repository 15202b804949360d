"""Exception types for errors that callers can handle."""


class LinemillError(Exception):
    """Base class for all linemill exceptions."""


class MissingInputError(LinemillError):
    """Raised when an input path or glob pattern has no matches."""


class CorruptInputError(LinemillError):
    """Raised when an input file does not match the format implied by its name."""


class RejectedLineError(LinemillError):
    """Raised when a job in strict mode encounters an invalid line."""


class OutputOverlapError(LinemillError):
    """Raised when an output path overlaps an input or another output."""


class TableStateError(LinemillError):
    """Raised when a table is inconsistent with the state last written by its job."""


class NoSharedFolderError(LinemillError):
    """Raised when a cluster has no shared directory configured for intermediate data."""
