"""Calendar attributes of wall-clock timestamps.

Timestamps are ``timestamp_ntz``, so the calendar day never depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregate.functions.values import as_column


def calendar_day(ts: str | Column) -> Column:
    """The calendar day of a timestamp (NULL stays NULL)."""
    return as_column(ts).cast("date")


def weekday_name(day: str | Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(as_column(day), "EEEE")


def is_weekend(day: str | Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` is 1 on Sunday, 7 on Saturday)."""
    return F.dayofweek(as_column(day)).isin(1, 7)
