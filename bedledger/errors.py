"""User-facing exceptions."""


class BedledgerError(Exception):
    """Base class for job failures; the store is left unchanged."""


class SetupError(BedledgerError):
    """The session or the store is not ready for the job."""


class InvalidInputError(BedledgerError):
    """An input file, date or path is invalid."""


class ConstraintError(BedledgerError):
    """Rows violate a primary key, foreign key or range constraint."""


class ConcurrentUpdateError(BedledgerError):
    """Another job modified the store concurrently; retry this job."""
