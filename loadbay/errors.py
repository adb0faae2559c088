"""Exceptions that abort a job before it publishes anything."""


class LoadError(Exception):
    """Base class of the errors raised by this library."""


class SchemaMismatchError(LoadError):
    """A declared column is missing or has the wrong type."""


class CountMismatchError(LoadError):
    """A count reconciliation check failed."""


class OrphanSalesError(LoadError):
    """Sales reference customers that are missing from the customer master."""


class MissingDeliveryError(LoadError):
    """An inbox contains no files for a batch."""


class UnfinishedBatchError(LoadError):
    """An earlier batch was interrupted and must be completed first."""


class ConcurrentWriteError(LoadError):
    """Another writer changed the warehouse while this transaction was open."""
