"""Custom exceptions raised by the jobs."""


class SourceError(ValueError):
    """A source table is missing or does not have the expected schema."""


class ResumeError(RuntimeError):
    """A run cannot resume from the requested stage because an earlier stage's output is unreliable."""


class LoadError(RuntimeError):
    """A load cannot be applied to the stored tables in their current state."""


class FitError(RuntimeError):
    """A model did not converge, so its scores are unreliable."""
