"""User-actionable exceptions. The CLI prints them without a traceback."""


class TabwrightError(Exception):
    """Base class for all errors explicitly raised by the library."""


class InvalidInput(TabwrightError, ValueError):
    """Raised when a table, record or setting fails a job's validation."""


class MissingArtifactError(TabwrightError, FileNotFoundError):
    """Raised when a saved model, feature list or result is not found at the given path."""


class SizeLimitExceededError(TabwrightError, ValueError):
    """Raised when a structure that must not scale with the data, such as a class list, exceeds its size limit."""
