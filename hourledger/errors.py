"""Exceptions raised to abort a run."""


class SyncError(Exception):
    """Base class for all data errors raised by this library."""


class SchemaMismatchError(SyncError):
    """A stored table is missing a declared column or has it with a different type."""


class DuplicateIdsError(SyncError):
    """A source table has duplicate ids, which would inflate totals and duplicate records."""


class SourceChangedError(SyncError):
    """The source changed during every copy attempt, so no consistent snapshot was taken."""


class MissingRecordKeyError(SyncError):
    """A strict run found visible destination records that have no key."""


class IncompleteScanError(SyncError):
    """The store scan missed a page, so its records would be created again as duplicates."""


class CallBudgetExceededError(SyncError):
    """A run reached its limit of write calls. Completed writes are not rolled back."""
