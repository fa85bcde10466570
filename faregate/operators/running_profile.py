"""Column profiles that add up: a summary of each delivery, and what all so far come to.

A summary holds counts, extremes, moments and two sketches for each column, of
a size that doesn't depend on the rows. Summaries combine without the rows, so
a new delivery is read once and earlier ones never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.operators.profiling import SKETCH_BITS, column_slot, value_as_text

#: Size of the quantile sketch; medians are off by about a third of a per cent of the ranks.
QUANTILE_SKETCH = 800
VALUE = "struct<l:bigint,d:double,t:timestamp_ntz,day:date,s:string>"
SUMMARY_SCHEMA = (
    "delivery bigint, started timestamp_ntz, position int, column_name string, delivered_rows bigint, present bigint, "
    f"low {VALUE}, high {VALUE}, mean double, squares double, distinct_sketch binary, quantile_sketch binary"
)


def typed_value(value: Column, type_: T.DataType) -> Column:
    """A value in the field for its type; the others are empty, so values of a column compare by it."""
    kinds = {"l": "bigint", "d": "double", "t": "timestamp_ntz", "day": "date", "s": "string"}
    slot = column_slot(type_)
    return F.when(value.isNotNull(), F.struct(*[(value if k == slot else F.lit(None)).cast(kind).alias(k) for k, kind in kinds.items()]))


def summarize(rows: DataFrame, columns: list[str], delivery: str = "delivery_id", delivered_at: str = "delivered_at") -> DataFrame:
    """One row of ``SUMMARY_SCHEMA`` for each delivery and column, from one scan."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.min(F.col(delivered_at).cast("timestamp_ntz")).alias("started")]
    entries = []
    for i, name in enumerate(columns):
        c, type_ = F.col(name), rows.schema[name].dataType
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"low{i}"), F.max(c).alias(f"high{i}"), F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_BITS)).alias(f"seen{i}")]
        moments = [F.lit(None).cast(t) for t in ("double", "double", "binary")]
        if column_slot(type_) in ("l", "d"):
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), (F.var_pop(x) * F.count(x)).alias(f"squares{i}"), F.kll_sketch_agg_double(x, F.lit(QUANTILE_SKETCH)).alias(f"ranks{i}")]
            moments = [F.col(f"{m}{i}") for m in ("mean", "squares", "ranks")]
        entries.append(F.struct(
            F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.col("rows").alias("delivered_rows"), F.col(f"n{i}").alias("present"),
            typed_value(F.col(f"low{i}"), type_).alias("low"), typed_value(F.col(f"high{i}"), type_).alias("high"),
            *(m.alias(a) for m, a in zip(moments, ("mean", "squares", "quantile_sketch"), strict=True)), F.col(f"seen{i}").alias("distinct_sketch"),
        ))
    wide = rows.groupBy(F.col(delivery).cast("bigint").alias("delivery")).agg(*aggs)
    names = [field.split(" ")[0] for field in SUMMARY_SCHEMA.split(", ")]
    return wide.select("delivery", "started", F.inline(F.array(*entries))).select(names)


def running_profile(summaries: DataFrame) -> DataFrame:
    """The profile of each column after each delivery, over it and all earlier ones."""
    so_far = Window.partitionBy("column_name").orderBy("started", "delivery").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda value: F.sum(value).over(so_far)
    # Moments are taken around the first delivery's mean, so that large numbers close together keep their spread.
    shifted = summaries.withColumn("shift", F.first("mean", ignorenulls=True).over(so_far.orderBy("started", "delivery").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    off = F.col("mean") - F.col("shift")
    sums = shifted.select(
        "delivery", "position", "column_name", "delivered_rows", "shift", (F.col("delivered_rows") - F.col("present")).alias("delivered_nulls"),
        total("delivered_rows").alias("row_count"), total("present").alias("n"), F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
        total(F.col("present") * off).alias("first"), total(F.col("squares") + F.col("present") * off * off).alias("second"),
        F.hll_union_agg("distinct_sketch").over(so_far).alias("seen"), F.kll_merge_agg_double("quantile_sketch").over(so_far).alias("ranks"),
    )
    n, numeric = F.col("n"), (F.col("n") > 0) & F.col("shift").isNotNull()
    spread = F.sqrt(F.greatest(F.col("second") - F.col("first") * F.col("first") / n, F.lit(0.0)) / n)
    return sums.select(
        F.col("delivery").alias("delivery_id"), "column_name", "delivered_rows", "delivered_nulls", "row_count", n.alias("not_null_count"),
        F.when(n > 0, F.hll_sketch_estimate("seen")).otherwise(F.lit(0)).cast("bigint").alias("distinct_count"),
        value_as_text(F.col("low")).alias("min"), value_as_text(F.col("high")).alias("max"),
        F.when(numeric, F.col("shift") + F.col("first") / n).alias("avg"),
        F.when(numeric, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("median"),
        F.when(numeric, spread).alias("std_dev_population"),
    )
