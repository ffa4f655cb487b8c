"""Status values and helpers. Every stage records row-level failures in a status column instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
NO_CONTEXT = "NO_CONTEXT"
ERROR = "ERROR"
ERROR_PREFIX = "ERROR: "


def format_error(error: Exception) -> str:
    """Return the exception message, or its class name if the message is empty."""
    return str(error) or type(error).__name__


def status_from_error(message: Column) -> Column:
    """Return `SUCCESS` if the error message is null, otherwise `ERROR: <message>`."""
    return F.coalesce(F.concat(F.lit(ERROR_PREFIX), message), F.lit(SUCCESS))


def succeeded(status_col: str) -> Column:
    """Return whether the status column equals `SUCCESS`. Null-safe: a null status counts as a failure."""
    return F.col(status_col).eqNullSafe(SUCCESS)


def status_message(status_col: str) -> Column:
    """Return the status with its error prefix removed."""
    return F.regexp_replace(status_col, f"^{ERROR_PREFIX}", "")


def status_outcome(status_col: str) -> Column:
    """Map the status to `SUCCESS` or `ERROR`, for reports that omit error messages."""
    return F.when(succeeded(status_col), SUCCESS).otherwise(ERROR)
