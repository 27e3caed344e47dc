"""User-facing exceptions that job operators are expected to act on."""

from collections.abc import Mapping


class RidemillError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class SettingsError(RidemillError):
    """A setting is missing or has an invalid value."""


class SourceError(RidemillError):
    """An input is missing, unreadable or lacks a required column."""


class MissingTableError(RidemillError):
    """A job needs a stored table or batch that does not exist."""


class DatabaseError(RidemillError):
    """A relational database is unreachable or rejected a statement."""


class LockError(RidemillError):
    """A table's write lock could not be acquired or was lost."""


class ConstraintError(RidemillError):
    """A batch violates the fact table's constraints, so none of its rows were loaded.

    `violations` maps each violated constraint to the number of rows that violate it.
    """

    def __init__(self, batch_id: str, rows_kept: int, violations: Mapping[str, int]):
        self.batch_id = batch_id
        self.rows_kept = rows_kept
        self.violations = {name: count for name, count in violations.items() if count}
        summary = ", ".join(
            f"{name} ({count} rows)" for name, count in self.violations.items()
        )
        super().__init__(f"Batch {batch_id} was refused; it breaks {summary}")
