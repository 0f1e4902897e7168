"""Exceptions that abort a job before it has modified any data."""


class RosterError(Exception):
    """A job cannot run as requested; the message tells the user what to fix."""


class MissingMasterError(RosterError):
    """The master table, or the file to load it from, does not exist."""

    def __init__(self, path: str):
        super().__init__(f"No master table at {path}. Migrate or load one first.")
