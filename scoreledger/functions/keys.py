"""Normalised keys for model names, accounts and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(name) -> Column:
    """Model names match ignoring case and trailing spaces (leading spaces matter)."""
    return F.lower(F.rtrim(_col(name)))


def _stripped(text) -> Column:
    """Text without white space at either end: spaces, tabs, line ends and form feeds."""
    return F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))


def account_key(key) -> Column:
    """Account keys match after trimming white space and upper-casing; other characters must agree."""
    return F.upper(_stripped(key))


def segment_key(segment) -> Column:
    return F.lower(_stripped(segment))


def utc_day(ts) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def finite(c) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def null_if_not_finite(c) -> Column:
    c = _col(c)
    return F.when(finite(c), c)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, read as UTC wall-clock time.

    ``F.lit(datetime)`` would convert through the driver process's local time zone; going through
    text keeps the wall-clock value whatever that zone is.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
