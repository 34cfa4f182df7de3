"""User-facing exceptions."""


class InputError(ValueError):
    """Raised when an input file, table or setting is invalid. The message explains what to fix."""
