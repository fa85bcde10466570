"""Dimensional-modelling operators: collapsing to one row per key, stacking
role-playing column groups, observed calendar days, unknown members,
dimension lookups and top-k rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.calendar import calendar_day
from faregate.operators.joins import bounded_lookup, lookup_side


def collapse_by_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per non-null key; each attribute is its own MAX over the key's rows.

    The maxima are independent, so one output row can combine values from
    different input rows. NULLs are ignored; text compares by code point.
    Partial aggregation runs before the shuffle, so a key held by many rows
    costs one partial row per map task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.max(a).alias(a) for a in attrs])
    )


def stack_roles(
    df: DataFrame,
    roles: Mapping[str, Mapping[str, str]],
    shared: Sequence[str] = (),
    role_col: str | None = None,
) -> DataFrame:
    """UNION ALL of several column groups under common names, in a single scan.

    ``roles`` maps a role name to ``{output column: source column}``; ``shared``
    columns are carried into every role. Duplicates are kept. Every role must
    map the same output columns, with the same types.
    """
    structs = []
    for role, cols in roles.items():
        fields = [F.lit(role).alias(role_col)] if role_col else []
        fields += [F.col(src).alias(dst) for dst, src in cols.items()]
        fields += [F.col(c).alias(c) for c in shared]
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))


def observed_dates(df: DataFrame, ts_cols: Sequence[str], name: str = "date_key") -> DataFrame:
    """Distinct calendar days of the non-null timestamps in ``ts_cols``.

    One scan explodes the days of all columns; ``distinct`` is a partial
    aggregate, so each task ships at most one row per day.
    """
    days = F.explode(F.array(*[calendar_day(c) for c in ts_cols])).alias(name)
    return df.select(days).where(F.col(name).isNotNull()).distinct()


def label_unknown_member(
    df: DataFrame, key: str, col: str, label: str, sentinel: str = "-1"
) -> DataFrame:
    """Force the unknown member's ``col`` to ``label``; other rows and columns stay."""
    labelled = F.when(F.col(key) == F.lit(sentinel), F.lit(label)).otherwise(F.col(col))
    return df.select([labelled.alias(c) if c == col else F.col(c) for c in df.columns])


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    pk: str,
    columns: Mapping[str, str],
    small: bool | None = None,
    fact_bounded: bool = False,
) -> DataFrame:
    """Many-to-one left lookup of dimension attributes; keeps every fact row.

    ``columns`` maps dimension columns to output names. ``small=None`` first
    writes the dimension to the checkpoint folder, so the planner broadcasts
    it only if its measured size is under the broadcast threshold;
    ``small=False`` leaves the join to Spark as it is (a shuffle join, or a
    broadcast chosen by AQE at run time), for dimensions that grow with the
    data such as cards, or when ``fact`` is already aggregated.
    ``fact_bounded=True`` says the fact side itself has a proven small size
    (a top-k result): its keys are broadcast into a semi join that trims the
    dimension to the matching rows while it is scanned, and only those few
    rows meet the fact. (An outer join cannot broadcast its preserved side.)
    """
    key = f"__dim_{pk}"
    side = dim.select(F.col(pk).alias(key), *[F.col(c).alias(o) for c, o in columns.items()])
    if fact_bounded:
        keys = F.broadcast(fact.select(F.col(fk).alias(key)).distinct())
        wanted = side.join(keys, key, "left_semi")
        return fact.join(wanted, F.col(fk) == F.col(key), "left").drop(key)
    if small is None:
        side, small = bounded_lookup(side)
    joined = fact.join(lookup_side(side, small), F.col(fk) == F.col(key), "left")
    return joined.drop(key)


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    pk: str,
    roles: Mapping[str, str],
    columns: Sequence[str],
    small: bool | None = None,
) -> DataFrame:
    """Join one dimension once per role (for example origin and destination).

    ``roles`` maps an output prefix to the fact's key column; attribute
    ``c`` of role ``p`` is written as ``p + c``. The dimension is checked for
    size once and reused by every role.
    """
    side = dim.select(pk, *columns)
    if small is None:
        side, small = bounded_lookup(side)
    out = fact
    for prefix, fk in roles.items():
        out = join_dimension(out, side, fk, pk, {c: prefix + c for c in columns}, small=small)
    return out


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ascending ``tie_break``.

    Sort with limit plans as ``TakeOrderedAndProject``: each task keeps its
    own top k and only those reach the final merge.
    """
    order: list[Column] = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)
