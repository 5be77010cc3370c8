"""Parsing of the ISO date and time text that the source systems export.

Raw tables carry dates and times as text. A row's *date* is the leading
``yyyy-MM-dd`` of that text when it names a real calendar day, else null, so
``2025-04-07 25:61:00`` still dates to 2025-04-07 while ``05/13/2025 15:43`` has
no date. A *valid time* is the whole text matching ``yyyy-MM-ddTHH:mm:ss``.
Typed ``date`` and ``timestamp`` columns are accepted as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def leading_date(df: DataFrame, name: str) -> Column:
    """Date of column ``name``: the leading calendar date of its text, or null."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    return F.when(col.rlike(_DATE_PREFIX), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def valid_timestamp(df: DataFrame, name: str) -> Column:
    """Timestamp of column ``name`` when the whole text is ``yyyy-MM-ddTHH:mm:ss``, else null."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.cast(T.TimestampType())
    if isinstance(dtype, T.DateType):
        return col.cast(T.TimestampType())
    return F.when(col.rlike(_TIME_TEXT), F.try_to_timestamp(col, F.lit(TIME_FORMAT)))


def age_days(as_of: str | dt.date, date_col: Column) -> Column:
    """Whole days from ``date_col`` to ``as_of``; negative for future dates."""
    return F.datediff(F.lit(_as_date(as_of)), date_col)


def window_start(as_of: str | dt.date, days: int) -> str:
    """First date of a trailing window of ``days`` days ending on ``as_of`` (inclusive)."""
    return (_as_date(as_of) - dt.timedelta(days=days)).isoformat()


def text_at_or_after(df: DataFrame, name: str, first_day: str) -> Column:
    """A filter Parquet can push down: true for every row whose date is on or after ``first_day``.

    For text columns, a leading ``yyyy-MM-dd`` that is on or after ``first_day``
    sorts at or after it as text, so this comparison keeps a superset of the
    rows the exact date test keeps and lets the scan skip row groups by their
    min/max statistics. The exact test must still be applied on top.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name) >= F.lit(first_day)
    return F.col(name) >= F.lit(_as_date(first_day))
