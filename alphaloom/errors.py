"""Input validation errors, raised before a job starts computing."""


class InputError(ValueError):
    """Base class for invalid job inputs."""


class MissingInputError(InputError):
    """An input path does not exist or contains no table."""


class EmptyInputError(InputError):
    """An input has no usable rows."""


class SchemaError(InputError):
    """A required column is missing or has the wrong type."""


class SettingError(InputError):
    """A setting is unknown or out of range."""
