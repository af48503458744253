"""Exception types that callers are expected to handle separately."""


class OrderlakeError(Exception):
    """A job rejected its input or could not finish."""


class SourceRejected(OrderlakeError, ValueError):
    """A source failed validation. Its target table was left unchanged."""


class TableNotFoundError(OrderlakeError):
    """A job needs a table that has not been loaded or built."""


class BuildFailed(OrderlakeError):
    """A data quality check failed, or a model could not be built."""


class PublishFailedError(OrderlakeError):
    """A published table does not match the rows that were written to it."""


def summarize_error(error: BaseException) -> str:
    """Return an error's type and message, without the JVM stack trace that Spark appends."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return f"{type(error).__name__}: {' '.join(lines)}"
