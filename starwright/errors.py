"""Exceptions raised by Starwright jobs."""


class StarwrightError(Exception):
    """Base class for this library's exceptions."""


class UsageError(StarwrightError, ValueError):
    """An argument refers to an unknown name or requests an unsupported option."""


class SourceError(StarwrightError):
    """A source is missing, is empty or does not match its declared schema."""


class DataQualityError(StarwrightError):
    """Data failed a rule, test or reconciliation that the caller chose to enforce."""


class OutputExistsError(StarwrightError):
    """An output already exists and the caller did not ask to overwrite it."""


class MissingOutputError(StarwrightError, KeyError):
    """A table or model was requested before any run published it."""

    __str__ = Exception.__str__


class ConcurrentWriteError(StarwrightError):
    """Another run published to the same directory while this run was in progress."""
