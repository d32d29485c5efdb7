"""Exceptions for expected job failures. Each is raised before the job modifies its output."""


class FeatureloomError(Exception):
    """Base class that lets callers distinguish validation failures from unexpected errors."""


class SettingsError(FeatureloomError, ValueError):
    """A setting or declaration is missing, unknown or conflicts with another."""


class RejectedRowsError(FeatureloomError):
    """The rows to be written violate the target table's constraints."""


class MissingTableError(FeatureloomError):
    """A required table has not been written yet."""


class EmptyExportError(FeatureloomError):
    """There is nothing to export, usually because the day has not been built or synced."""
