"""Exceptions raised to prevent incorrect results from being written."""


class ErarioError(Exception):
    """Base class for all erario errors."""


class ColumnMismatchError(ErarioError):
    """Incoming column names or their order do not match the existing table."""


class YearNotClosedError(ErarioError):
    """A history load was requested for a fiscal year that has not closed."""


class SourceError(ErarioError):
    """A required source is missing or unreadable."""


class ControlTableTooLargeError(ErarioError):
    """A control table (one row per year, dataset or column) has far more rows than expected."""
