"""Exceptions raised by Rollbook jobs."""


class RollbookError(Exception):
    """Base class for job failures with a user-facing message."""


class InvalidPeriodError(RollbookError, ValueError):
    """A date argument is malformed or invalid, or the start date is after the end date."""


class ValidationError(RollbookError):
    """Data failed a validation check."""


class WriteConflictError(RollbookError):
    """A concurrent writer changed the table first. Nothing was committed, so it is safe to retry."""


class DatabaseConnectionError(RollbookError):
    """The database is unavailable or authentication failed."""


class SourceBusyError(RollbookError):
    """The source database changed too often to get a consistent read without locks."""


class StaleIndexError(RollbookError):
    """A stored index is out of date because its source has changed."""
