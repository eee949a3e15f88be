"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """Base class for all input data errors."""


class SchemaError(InputError):
    """A table is missing a declared column or stores it with an incompatible type."""


class SnapshotError(InputError):
    """A snapshot is missing or has no nodes."""


class CorruptInputError(InputError):
    """A record or file could not be decoded in strict mode."""
