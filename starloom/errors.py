"""Exceptions raised when a job aborts."""


class Refusal(Exception):
    """A job aborted intentionally without publishing any changes."""


class SchemaMismatchError(Refusal):
    """A declared column is missing from a stored table or has a different data type."""


class MissingTableError(Refusal, LookupError):
    """A table required by the job is missing from the warehouse."""


class InvalidWarehouseStateError(Refusal, ValueError):
    """The job cannot keep the warehouse consistent given its current state."""


class ConstraintViolationError(Refusal):
    """Staged tables violate a declared constraint and cannot be published."""


class ReconciliationError(Refusal):
    """Two independently computed values that should be equal do not match."""


class PublishConflictError(Refusal):
    """A concurrent writer published a release while this one was being prepared."""


def reconcile(check_name: str, expected: int, actual: int) -> None:
    """Raise :class:`ReconciliationError` if ``actual`` differs from ``expected``."""
    if expected != actual:
        raise ReconciliationError(f"{check_name}: expected {expected}, found {actual}")
