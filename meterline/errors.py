"""Exceptions raised by jobs."""


class JobError(RuntimeError):
    """Raised when a job aborts to avoid losing data or publishing an incorrect table."""
