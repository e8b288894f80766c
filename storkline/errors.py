"""Exceptions raised when a job rejects its input."""


class MissingInput(FileNotFoundError):
    """A requested file, table or ingest date does not exist."""


class ContractViolation(ValueError):
    """The input violates the contract, so nothing was published. `verdict` names the first failed rule."""

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


class IntegrityError(RuntimeError):
    """Stored data does not match its input or its recorded metadata."""
