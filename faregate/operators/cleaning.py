"""Generic cleaning operators: renaming, casting, key filters, defaults,
group-based imputation and deduplication.

None of these knows any transit column name; ``faregate.plans.transit``
composes them into the staging model.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.operators.joins import bounded_lookup, lookup_side

# A pair of columns that identify each other, such as a route code and its name.
Pair = tuple[str, str]


def rename_columns(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select the mapped columns, in mapping order, under their new names."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast the named columns, keeping column order.

    ``strict`` uses ``CAST`` (ANSI mode raises on malformed or overflowing
    values); otherwise ``TRY_CAST`` turns such values into NULL.
    """
    def cast(name: str) -> Column:
        c = F.col(name)
        if name not in types:
            return c
        return (c.cast(types[name]) if strict else c.try_cast(types[name])).alias(name)

    return df.select([cast(name) for name in df.columns])


def all_present(cols: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    return df.where(all_present(cols))


def fill_defaults(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs in the named columns with a fixed value, keeping column order."""
    return df.select(
        [
            F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
            for c in df.columns
        ]
    )


def fill_unknown(df: DataFrame, sentinels: Mapping[str, Any]) -> DataFrame:
    """Give missing keys and names the unknown-member sentinel of their column."""
    return fill_defaults(df, sentinels)


def impute_from_group(
    df: DataFrame,
    col: str,
    by: str,
    null_group: bool = True,
    method: str = "lookup",
) -> DataFrame:
    """Fill NULLs in ``col`` with the greatest non-null ``col`` among rows sharing ``by``.

    ``null_group=True`` treats all rows with a NULL ``by`` as one group, the
    way a window partition does; otherwise such rows get no donor.

    ``method='window'`` is the direct ``MAX() OVER (PARTITION BY by)`` form. It
    sends each group to one task, which is slow when a few groups hold most of
    the rows. ``method='lookup'`` (the default) aggregates the donors with a
    map-side partial aggregate, writes them to the checkpoint folder and joins
    them back; the planner broadcasts them when their measured size is small.
    """
    if method == "window":
        donor = F.max(col).over(Window.partitionBy(by))
        if not null_group:
            donor = F.when(F.col(by).isNotNull(), donor)
        filled = F.coalesce(F.col(col), donor)
        return df.select([filled.alias(c) if c == col else F.col(c) for c in df.columns])
    return repair_from_donors(df, [(by, col)], null_group=null_group, both_ways=False)


def pair_donors(
    df: DataFrame, pairs: Sequence[Pair], null_group: bool = True, both_ways: bool = True
) -> DataFrame:
    """Donor table for repairing pairs of columns that identify each other.

    One row per (target column, partner value): ``donor`` is the greatest
    non-null value of the target among rows carrying that partner value. With
    ``both_ways`` a pair (a, b) fills b from a and a from b; otherwise only b
    from a. Partner and value columns of all pairs must share one type.

    All directions come from one scan: each row gives its (pair, code, name)
    entries, and a hash-based ``distinct`` with map-side combining leaves the few
    combinations that occur, however many rows there are. Both directions and
    the string ``MAX`` (a sort-based aggregate in Spark) work on those only.
    """
    return donors_of_values(pair_values(df, pairs), pairs, null_group, both_ways)


def pair_values(df: DataFrame, pairs: Sequence[Pair], keep: Sequence[str] = ()) -> DataFrame:
    """The combinations of values that occur in each pair of columns: its number ``pair``, ``code`` and ``name``.

    ``keep`` names columns by which they are listed apart.
    """
    entries = [
        F.struct(F.lit(i).alias("pair"), F.col(code).alias("code"), F.col(name).alias("name"))
        for i, (code, name) in enumerate(pairs)
    ]
    return df.select(*keep, F.inline(F.array(*entries))).distinct()


def pair_fills(seen: DataFrame, pairs: Sequence[Pair], both_ways: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """What each combination of ``pair_values`` says about filling a column: ``target``, ``partner`` value, ``value``."""

    def fill(targets: list[str], partner: str, value: str) -> Column:
        target = F.element_at(F.array(*map(F.lit, targets)), F.col("pair") + 1)
        return F.struct(target.alias("target"), F.col(partner).alias("partner"), F.col(value).alias("value"))

    fills = [fill([name for _, name in pairs], "code", "name")]
    if both_ways:
        fills.append(fill([code for code, _ in pairs], "name", "code"))
    return seen.select(*keep, F.inline(F.array(*fills)))


def donors_of_values(
    seen: DataFrame, pairs: Sequence[Pair], null_group: bool = True, both_ways: bool = True
) -> DataFrame:
    """The donor table of ``pair_donors``, from the combinations of ``pair_values``."""
    donors = pair_fills(seen, pairs, both_ways).where(F.col("value").isNotNull())
    if not null_group:
        donors = donors.where(F.col("partner").isNotNull())
    return donors.groupBy("target", "partner").agg(F.max("value").alias("donor"))


def apply_donors(
    df: DataFrame,
    donors: DataFrame,
    pairs: Sequence[Pair],
    null_group: bool = True,
    small: bool = False,
    both_ways: bool = True,
    into: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill NULLs of the paired columns from a ``pair_donors`` table.

    Every fill reads the original values of the row, never a value filled by
    another fill, because all replacements happen in one final projection.
    ``into`` writes a filled column under a new name and keeps the original.
    """
    into = dict(into or {})
    out = df
    filled: dict[str, Column] = {}
    for code, name in pairs:
        directions = [(name, code), (code, name)] if both_ways else [(name, code)]
        for target, partner in directions:
            key, donor = f"__key_{target}", f"__donor_{target}"
            side = donors.where(F.col("target") == F.lit(target)).select(
                F.col("partner").alias(key), F.col("donor").alias(donor)
            )
            cond = F.col(partner).eqNullSafe(F.col(key)) if null_group else F.col(partner) == F.col(key)
            out = out.join(lookup_side(side, small), cond, "left").drop(key)
            filled[target] = F.coalesce(F.col(target), F.col(donor))
    cols = []
    for c in df.columns:
        if c in filled and c not in into:
            cols.append(filled[c].alias(c))
        else:
            cols.append(F.col(c))
    cols += [filled[c].alias(new) for c, new in into.items()]
    return out.select(cols)


def repair_from_donors(
    df: DataFrame,
    pairs: Sequence[Pair],
    null_group: bool = True,
    both_ways: bool = True,
) -> DataFrame:
    donors, small = bounded_lookup(pair_donors(df, pairs, null_group, both_ways))
    return apply_donors(df, donors, pairs, null_group, small, both_ways)


def repair_pairs(
    df: DataFrame,
    pairs: Sequence[Pair],
    null_group: bool = True,
    method: str = "lookup",
) -> DataFrame:
    """Fill codes from names and names from codes for each (code, name) pair.

    For a pair (code, name): a NULL name takes the greatest name among rows
    with the same code, and a NULL code the greatest code among rows with the
    same name. All fills read original values. ``null_group`` and ``method``
    are as in ``impute_from_group``.
    """
    if method == "window":
        filled: dict[str, Column] = {}
        for code, name in pairs:
            for target, partner in ((name, code), (code, name)):
                donor = F.max(target).over(Window.partitionBy(partner))
                if not null_group:
                    donor = F.when(F.col(partner).isNotNull(), donor)
                filled[target] = F.coalesce(F.col(target), donor)
        return df.select([filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
    return repair_from_donors(df, pairs, null_group)


def first_by_order(order_first: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last ordering on ``order_first`` and then every other column
    in table order: a total order, so the first row is fixed up to identical rows."""
    rest = [c for c in columns if c not in order_first]
    return [F.col(c).asc_nulls_last() for c in list(order_first) + rest]


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first whole row per key under ``order_by``; NULL keys form one key.

    ``row_number() = 1`` lets Catalyst insert a partial top-1 before the
    shuffle (``WindowGroupLimit``), so a key held by many rows is cut down on
    the map side and never reaches one task whole.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
