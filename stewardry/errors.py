"""Exceptions raised when a job cannot continue."""


class StewardryError(Exception):
    """Base class for errors raised by this library."""


class InvalidSetting(StewardryError, ValueError):
    """A job received an invalid setting."""


class MissingTable(StewardryError):
    """A required table is missing from the data directory."""


class SchemaMismatch(StewardryError):
    """A declared column is missing from an input or has an incompatible type."""


class IncompleteInputError(StewardryError):
    """A job in strict mode found a page with no usable response in the landed data."""


class IncompleteOutputError(StewardryError):
    """The data received by the target system does not match the data sent."""


class UnknownRoleError(StewardryError):
    """A job was asked to assign a role that does not exist on the platform."""


class PublishConflict(StewardryError):
    """Another writer published to the same directory first, or with different settings."""


class NoSharedFolderError(StewardryError):
    """No shared directory accessible to all executors is configured for the cluster."""
