"""Exceptions raised to abort a job when validation fails."""


class CheckFailed(RuntimeError):
    """A reconciliation or precondition check failed, so the output must not be used."""


class LayoutError(ValueError):
    """A table does not have the layout that the job requires."""
