"""Exception types that callers may want to handle separately."""

from py4j.protocol import Py4JJavaError


class TablecookError(Exception):
    """Base class for all tablecook exceptions."""


class SettingError(TablecookError, ValueError):
    """A setting is malformed or refers to a table, column or folder that does not exist."""


class SchemaMismatchError(TablecookError):
    """Rows or files do not match the schema declared by their table or catalog."""


class NoDataError(TablecookError):
    """A load found no input data and left its target unchanged."""


class NoCatalogError(TablecookError):
    """The column catalog has no entry for a table."""


class ConcurrentChangeError(TablecookError):
    """Another run modified a folder after this run read it. Nothing was published."""


class StaleCopyError(TablecookError):
    """A snapshot is older than one the job has already replicated and would overwrite newer rows."""


class DatabaseError(TablecookError):
    """A relational database rejected a connection or a statement. The transaction was rolled back."""


def format_error(error: BaseException) -> str:
    """Format an error for reports and logs. For Spark JVM errors, return the root cause without the stack trace."""
    if not isinstance(error, Py4JJavaError):
        return str(error)
    cause = error.java_exception
    while (next_cause := cause.getCause()) is not None:
        cause = next_cause
    return cause.toString()
