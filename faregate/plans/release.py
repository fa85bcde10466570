"""Releases of the star schema: all its tables change at once, and an earlier release can come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.operators.joins import intermediate_copies, materialize
from faregate.plans import transit
from faregate.plans.refresh import STAR_MODELS, in_parallel
from faregate.sources.versions import PART, PartedTables

WHOLE = "all"  # a released table has one part


def release(tables: PartedTables, bronze: DataFrame, options: transit.StagingOptions = transit.DEFAULT) -> dict[str, DataFrame]:
    """Build the star schema from raw taps and let its tables replace the ones released before, in one step.

    Returns them. Readers of the former release keep it; ``tables.restore`` brings it back.
    """
    with intermediate_copies(tables.spark):
        staged = materialize(transit.stage_trips(bronze, options))
        models = {name: build(staged) for name, build in STAR_MODELS.items()}
        written = in_parallel([lambda n=name, m=model: tables.write(n, m.withColumn(PART, F.lit(WHOLE))) for name, model in models.items()])
    tables.switch(dict(zip(models, written, strict=True)), dict.fromkeys(models, [WHOLE]))
    return {name: tables.read(name, model.schema) for name, model in models.items()}


def compare_releases(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """For each table its rows in both releases, and how many are in the later one just as in the earlier one."""
    def sides(name: str) -> DataFrame:
        rows = before[name].withColumn("later", F.lit(0)).unionByName(after[name].withColumn("later", F.lit(1)))
        each = rows.groupBy(before[name].columns).agg(F.count_if(F.col("later") == 0).alias("old"), F.count_if(F.col("later") == 1).alias("new"))
        kept = F.sum(F.when(F.col("old") > 0, F.col("new")).otherwise(0))
        return each.agg(*(F.coalesce(n, F.lit(0)).alias(c) for c, n in (("rows_before", F.sum("old")), ("rows_after", F.sum("new")), ("rows_kept", kept)))).select(F.lit(name).alias("table_name"), "*")

    first, *others = map(sides, before)
    for other in others:
        first = first.unionByName(other)
    return first
