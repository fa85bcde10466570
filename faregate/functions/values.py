"""Value conversions shared by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_to_int(col: str | Column, strict: bool = True) -> Column:
    """Cast to INT, cutting any fraction toward zero (3500.75 -> 3500, -3500.5 -> -3500).

    ``strict`` raises on values an INT cannot hold (ANSI behaviour); otherwise
    such values become NULL.
    """
    c = as_column(col)
    return c.cast("int") if strict else c.try_cast("int")


def whole_amount(col: str | Column, strict: bool = True) -> Column:
    """A fare in whole currency units: truncated toward zero, and 0 when missing.

    A missing fare and a free ride both become 0, which is how the staging
    layer treats them.
    """
    return F.coalesce(truncate_to_int(col, strict), F.lit(0))
