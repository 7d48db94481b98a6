"""Exceptions raised when a job rejects a change to a store."""


class LoadError(ValueError):
    """A snapshot was not committed. Earlier commits remain visible."""


class SnapshotRejected(LoadError):
    """A file was modified after it was loaded, or arrived out of order.

    ``results`` holds the outcome for every file the run discovered.
    """

    def __init__(self, message: str, results: list):
        super().__init__(message)
        self.results = results


class SchemaMismatch(LoadError):
    """The schema of an input file or a store does not match the feed definition."""


class ReconciliationFailed(LoadError):
    """The rows written for a snapshot do not match the rows received."""


class CorruptStore(LoadError):
    """Committed files are missing from the store."""


class LossyMigration(ValueError):
    """A column type change would alter stored values."""
