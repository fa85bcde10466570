"""Column profile against values computed by hand in Python, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from faregate.operators.profiling import PROFILE_COLUMNS, plain_number, profile

ROWS = [
    ("a", 3, 1.5, dt.datetime(2023, 4, 1, 6, 0, 0)),
    ("b", 1, None, dt.datetime(2023, 4, 2, 6, 0, 0)),
    ("a", None, -2.0, None),
    (None, 4, 20000000.0, dt.datetime(2023, 3, 30, 23, 59, 59)),
]
SCHEMA = "s string, i int, d double, t timestamp_ntz"


def by_name(df):
    return {r.column_name: r for r in df.collect()}


def test_exact_profile(spark):
    got = by_name(profile(spark.createDataFrame(ROWS, SCHEMA)))
    assert list(got) == ["s", "i", "d", "t"]
    s, i, d, t = got["s"], got["i"], got["d"], got["t"]
    assert (s.data_type, s.row_count, s.distinct_count, s.min, s.max) == ("string", 4, 2, "a", "b")
    assert s.not_null_proportion == pytest.approx(0.75) and s.avg is None and not s.is_unique
    assert (i.min, i.max, i.distinct_count, i.is_unique) == ("1", "4", 3, False)
    assert i.avg == pytest.approx(statistics.mean([3, 1, 4]))
    assert i.median == 3.0
    assert i.std_dev_population == pytest.approx(statistics.pstdev([3, 1, 4]))
    assert i.std_dev_sample == pytest.approx(statistics.stdev([3, 1, 4]))
    assert (d.min, d.max, d.median) == ("-2.0", "20000000.0", 1.5)
    assert (t.min, t.max, t.data_type) == ("2023-03-30 23:59:59", "2023-04-02 06:00:00", "timestamp_ntz")


def test_even_count_median_is_the_mean_of_the_middle_two(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    assert by_name(profile(df))["x"].median == 2.5


def test_empty_and_all_null_columns(spark):
    empty = by_name(profile(spark.createDataFrame([], SCHEMA)))
    assert all(r.row_count == 0 and r.not_null_proportion is None and r.distinct_count == 0 for r in empty.values())
    nulls = by_name(profile(spark.createDataFrame([(None, None, None, None)] * 3, SCHEMA)))
    assert all(r.not_null_proportion == 0.0 and r.min is None for r in nulls.values())


def test_approx_profile_matches_exact_on_small_data(spark):
    df = spark.createDataFrame(ROWS * 50, SCHEMA)
    exact, approx = by_name(profile(df)), by_name(profile(df, approx=True))
    assert list(profile(df, approx=True).columns) == PROFILE_COLUMNS
    for name in exact:
        assert approx[name].distinct_count == exact[name].distinct_count
        assert (approx[name].min, approx[name].max, approx[name].row_count) == (
            exact[name].min, exact[name].max, exact[name].row_count)


def test_approx_profile_error_bounds_on_taps(spark, data_dir):
    from pyspark.sql import functions as F

    taps = spark.read.parquet(f"{data_dir}/sf0.01/taps.parquet")
    exact, approx = by_name(profile(taps)), by_name(profile(taps, approx=True))
    for name, row in approx.items():
        truth = exact[name]
        assert abs(row.distinct_count - truth.distinct_count) <= 0.05 * truth.distinct_count
        for col in ("row_count", "not_null_proportion", "min", "max", "avg", "std_dev_population"):
            a, b = getattr(row, col), getattr(truth, col)
            assert a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(b)))
        if row.median is None:
            continue
        x = F.col(name).cast("double")
        n, below, at_most = taps.agg(
            F.count(x), F.count_if(x < row.median), F.count_if(x <= row.median)
        ).first()
        middle = (n + 1) / 2
        nearest = min(max(middle, below + 1), at_most)
        assert below < at_most and abs(nearest - middle) <= 0.01 * n


def test_numbers_are_written_with_all_digits(spark):
    values = [1.5e-15, -2.0e-4, 0.0, 12.25, 1.0e7, 123456789.125, -1.5e30]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(plain_number(F.col("x").cast("string"))).collect()] == [
        "0.0000000000000015", "-0.0002", "0.0", "12.25", "10000000.0", "123456789.125", "-15" + "0" * 29 + ".0",
    ]


def test_approx_profile_is_one_scan(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/rows")
    plan = profile(spark.read.parquet(f"{tmp_path}/rows"), approx=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
