"""User-facing exceptions raised by jobs."""


class PayledgerError(Exception):
    """Base class for the expected errors raised by this package."""


class NamespaceNotFound(PayledgerError):
    """A level of the provider namespace is missing from the registry."""


class NoUsableHead(PayledgerError):
    """None of the chain height responses can be decoded."""


class ConcurrentCommit(PayledgerError):
    """Another run changed the state after this one read it."""


class BackupMismatch(PayledgerError):
    """A backup does not match its source ledger when read back."""


class NoSharedFolder(PayledgerError):
    """The session runs on a cluster but has no shared directory configured."""


class NoSharedDatabase(PayledgerError):
    """Executors run in separate processes, but no database they can reach is configured."""


class NotSetUp(PayledgerError):
    """A job was started on a deployment whose state has not been initialized."""


class ExactlyOnceWriteError(PayledgerError):
    """Rows could not be written to a database exactly once."""


class InjectedFailure(PayledgerError):
    """Fault injection aborted a run between its writes and its commit to test recovery."""
