"""Column expressions built only from Spark built-ins, so they stay inside
whole-stage code generation."""

from faregate.functions.calendar import calendar_day, is_weekend, weekday_name
from faregate.functions.values import as_column, whole_amount, truncate_to_int

__all__ = [
    "as_column",
    "calendar_day",
    "is_weekend",
    "truncate_to_int",
    "weekday_name",
    "whole_amount",
]
