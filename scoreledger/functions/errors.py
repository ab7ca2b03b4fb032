"""Error text of failed requests: ``<code>-|-<message>-|-``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import _col

DELIMITER = "-|-"


def error_code(errors) -> Column:
    """Text before the first delimiter, trimmed; the whole trimmed text when there is none."""
    e = _col(errors)
    pos = F.instr(e, DELIMITER)
    head = F.when(pos > 0, F.substring(e, F.lit(1), pos - 1)).otherwise(e)
    return F.trim(head, F.lit(" \t\n\r"))


def format_error(code: str, message: str) -> str:
    """Error text written by failing jobs; NULL parts become empty text."""
    return f"{code or ''}{DELIMITER}{message or ''}{DELIMITER}"


def exception_code(exc: BaseException) -> str:
    """A stable code for an exception: Spark's error condition when present, else the class name."""
    getter = getattr(exc, "getCondition", None)
    if callable(getter):
        try:
            cond = getter()
        except Exception:
            cond = None
        if cond:
            return str(cond)
    return type(exc).__name__
