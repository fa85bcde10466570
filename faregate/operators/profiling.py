"""Column profiling: counts, distinctness, range and spread of every column.

Two plans, each a single scan:

* One wide global aggregate computes every column's non-null count, range
  and moments. Without a grouping key it needs no sort, and every function
  merges partial results, so each task sends one row.
* Exact distinct counts unpivot the table into (column, typed value) pairs
  and count distinct pairs per column with hash aggregates, instead of one
  ``count(DISTINCT)`` per column (which Spark plans with an ``Expand``
  copying every row once per column).

``approx=True`` replaces exact distinct counts and medians with sketches
(HyperLogLog and a quantile summary) inside the wide aggregate, so memory
per task is bounded: the variant for large deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregate.operators.joins import materialize

PROFILE_COLUMNS = [
    "column_name", "data_type", "row_count", "not_null_proportion", "distinct_count",
    "distinct_proportion", "is_unique", "min", "max", "avg", "median",
    "std_dev_population", "std_dev_sample",
]

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)

# Size of the distinct-count sketch (2 ** 14 registers, a standard error of
# under 1 %), and the accuracy of the quantile summary (rank error at most
# 1 / accuracy of the count).
SKETCH_BITS = 14
APPROX_ACCURACY = 1_000


def column_slot(dt: T.DataType) -> str:
    """The kind of a type: l whole number, d fraction, t timestamp, day date, s anything else."""
    if isinstance(dt, INTEGRAL):
        return "l"
    if isinstance(dt, FRACTIONAL):
        return "d"
    if isinstance(dt, TIMESTAMPS):
        return "t"
    if isinstance(dt, T.DateType):
        return "day"
    return "s"


def _long_format(df: DataFrame) -> DataFrame:
    """One row per (input row, non-null column value): the value in a slot for its type."""
    entries = []
    for f in df.schema.fields:
        slot = column_slot(f.dataType)
        c = F.col(f"`{f.name}`")
        values = {
            "s": (c.cast("string") if slot == "s" else F.lit(None).cast("string")),
            "l": (c.cast("bigint") if slot == "l" else F.lit(None).cast("bigint")),
            "d": (c.cast("double") if slot == "d" else F.lit(None).cast("double")),
            "t": (c.cast("timestamp_ntz") if slot == "t" else F.lit(None).cast("timestamp_ntz")),
            "day": (c if slot == "day" else F.lit(None).cast("date")),
        }
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                c.isNotNull().alias("present"),
                F.struct(*[v.alias(k) for k, v in values.items()]).alias("value"),
            )
        )
    return df.select(F.inline(F.array(*entries))).where("present").drop("present")


def exact_distinct_counts(df: DataFrame) -> DataFrame:
    """``column_name, distinct_count`` for every column with a non-null value."""
    pairs = _long_format(df).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def exact_medians(df: DataFrame) -> DataFrame:
    """``column_name, median`` of every numeric column, exactly, without one task
    ever holding a whole column.

    Values are reduced to a frequency table per (column, value) with hash
    aggregates, range-partitioned by (column, value) and written to the
    checkpoint folder with their range number. Each range's row count gives
    the offset of the next one (a table of ranges by columns), a running
    count inside each range then gives every value's rank, and the one or
    two values at the middle ranks make the median (the mean of the two
    middle values for an even count).
    """
    numeric = [f for f in df.schema.fields if column_slot(f.dataType) in ("l", "d")]
    if not numeric:
        return df.sparkSession.createDataFrame([], "column_name string, median double")
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("double").alias("x"))
        for f in numeric
    ]
    values = df.select(F.inline(F.array(*entries))).where(F.col("x").isNotNull())
    freq = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(
        freq.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id())
    )
    per_part = ranged.groupBy("column_name", "part").agg(F.sum("n").alias("part_n"))
    by_part = Window.partitionBy("column_name").orderBy("part")
    offsets = per_part.select(
        "column_name",
        "part",
        (F.sum("part_n").over(by_part) - F.col("part_n")).alias("before"),
        F.sum("part_n").over(Window.partitionBy("column_name")).alias("total"),
    )
    within = Window.partitionBy("column_name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(offsets, ["column_name", "part"]).select(
        "column_name", "x", "n", "total", (F.col("before") + F.sum("n").over(within)).alias("upto")
    )
    low = F.floor((F.col("total") + 1) / 2)
    high = F.floor(F.col("total") / 2) + 1
    at_low, at_high = _holds_rank(low), _holds_rank(high)
    middle = ranked.where(at_low | at_high)
    return middle.groupBy("column_name").agg(
        ((F.max(F.when(at_low, F.col("x"))) + F.max(F.when(at_high, F.col("x")))) / 2).alias("median")
    )


def _holds_rank(rank: Column) -> Column:
    """True on the frequency row whose value occupies the 1-based ``rank``."""
    return (F.col("upto") - F.col("n") < rank) & (rank <= F.col("upto"))


def plain_number(text: Column) -> Column:
    """The text of a double with all of its digits and no exponent."""
    sign, whole, part, power = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5))
    part, power = F.regexp_replace(part, "0+$", ""), power.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, part)
    behind = F.substring(part, power + 1, F.length(part))
    large = F.concat(sign, whole, F.rpad(part, power, F.lit("0")), F.lit("."), F.when(behind == "", "0").otherwise(behind))
    return F.when(~text.contains("E"), text).when(power < 0, small).otherwise(large)


def _as_text(c: Column, dt: T.DataType) -> Column:
    """A column's min or max written as text in its own type, a double's with an exponent."""
    slot = column_slot(dt)
    if slot == "d":
        return c.cast("double").cast("string")
    if slot == "t":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def value_as_text(value: Column) -> Column:
    """A value that is held in the field for its kind, written as in a profile."""
    return F.coalesce(
        value["l"].cast("string"), plain_number(value["d"].cast("string")), F.date_format(value["t"], "yyyy-MM-dd HH:mm:ss"), value["day"].cast("string"), value["s"]
    )


def profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column: ``PROFILE_COLUMNS``.

    ``row_count`` counts all rows; proportions divide by it (NULL on an
    empty table); ``distinct_count`` counts distinct non-null values;
    ``min``/``max`` are compared in the column's type and written as text;
    ``avg``, ``median`` and the standard deviations cover numeric columns only.
    """
    fields = list(df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if approx:
            hashed = F.when(c.isNotNull(), F.xxhash64(c))
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_BITS))).alias(f"distinct{i}"))
        if column_slot(f.dataType) in ("l", "d"):
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"avg{i}"),
                F.stddev_pop(x).alias(f"sdp{i}"),
                F.stddev_samp(x).alias(f"sds{i}"),
            ]
            if approx:
                aggs.append(F.percentile_approx(x, F.lit(0.5), F.lit(APPROX_ACCURACY)).cast("double").alias(f"med{i}"))
    wide = df.agg(*aggs)

    def numeric(name: str, i: int, f: T.StructField) -> Column:
        if column_slot(f.dataType) in ("l", "d"):
            return F.col(f"{name}{i}").cast("double")
        return F.lit(None).cast("double")

    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(column_slot(f.dataType) == "d").alias("fractional"),
            F.col("__rows").cast("bigint").alias("row_count"),
            F.col(f"n{i}").cast("bigint").alias("non_null"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min"),
            _as_text(F.col(f"hi{i}"), f.dataType).alias("max"),
            numeric("avg", i, f).alias("avg"),
            *([F.col(f"distinct{i}").alias("distinct_count"), numeric("med", i, f).alias("median")] if approx else []),
            numeric("sdp", i, f).alias("std_dev_population"),
            numeric("sds", i, f).alias("std_dev_sample"),
        )
        for i, f in enumerate(fields)
    ]
    per_column = wide.select(F.inline(F.array(*entries)))
    counted = per_column
    if not approx:
        counted = counted.join(exact_distinct_counts(df), "column_name", "left").join(exact_medians(df), "column_name", "left")
    rows = F.col("row_count")
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")

    def share(c: Column) -> Column:
        return F.when(rows > 0, c / rows).cast("double")

    return counted.orderBy("position").select(
        "column_name",
        "data_type",
        "row_count",
        share(F.col("non_null")).alias("not_null_proportion"),
        distinct.alias("distinct_count"),
        share(distinct).alias("distinct_proportion"),
        (distinct == rows).alias("is_unique"),
        *[F.when(F.col("fractional"), plain_number(F.col(c))).otherwise(F.col(c)).alias(c) for c in ("min", "max")],
        "avg",
        F.col("median").cast("double").alias("median"),
        "std_dev_population",
        "std_dev_sample",
    )
