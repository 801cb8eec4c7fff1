"""Errors raised by table reads and writes."""


class TableNotFoundError(LookupError):
    """The table has never been written."""


class VersionNotFoundError(LookupError):
    """No table version matches the requested version number or timestamp."""


class TableExistsError(RuntimeError):
    """The table already exists in ``error`` mode, or an initial write found unrelated data."""


class SchemaMismatchError(ValueError):
    """A batch is incompatible with the table's schema or partitioning. Nothing was written."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed and can be retried."""


class SourceRewrittenError(RuntimeError):
    """Previously consumed source rows were overwritten, so the consumer must be rebuilt."""


class CatalogSyncError(RuntimeError):
    """The write was committed but the catalog update failed. Only ``register`` needs a retry."""
