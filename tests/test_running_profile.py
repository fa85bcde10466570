"""Profiles added up from summaries against exact ones of all rows so far."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from faregate.operators.profiling import profile
from faregate.plans import jobs, transit


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_delivery_updates_the_profile(spark, data_dir, scratch, folder):
    path = f"{data_dir}/{folder}"
    feed = jobs.read_deliveries(spark, path)
    found = {(r.delivery_id, r.column_name): r for r in jobs.profile_by_delivery(spark, path, scratch).collect()}
    again = {(r.delivery_id, r.column_name): r for r in jobs.profile_by_delivery(spark, path, scratch).collect()}
    but_median = lambda rows: {k: r.asDict() | {"median": None} for k, r in rows.items()}  # combined sketches drop ranks at random
    assert but_median(found) == but_median(again) and len(found) == 22 * feed.select("delivery_id").distinct().count()

    order = [r[0] for r in feed.groupBy("delivery_id").agg(F.min("delivered_at").alias("at")).orderBy("at", "delivery_id").collect()]
    for last in (order[0], order[-1]):
        rows = feed.where(F.col("delivery_id").isin(order[: order.index(last) + 1]))
        own = rows.where(F.col("delivery_id") == last)
        for exact in profile(rows.select(transit.RAW_COLUMNS)).collect():
            r = found[last, exact.column_name]
            assert (r.row_count, r.min, r.max, r.delivered_rows) == (exact.row_count, exact.min, exact.max, own.count())
            assert r.delivered_nulls == own.where(F.col(exact.column_name).isNull()).count()
            assert r.not_null_count == round(exact.not_null_proportion * exact.row_count)
            assert abs(r.distinct_count - exact.distinct_count) <= max(1, 0.05 * exact.distinct_count)
            assert (r.avg is None) == (exact.avg is None) == (r.median is None)
            if r.avg is not None:
                assert math.isclose(r.avg, exact.avg, rel_tol=1e-9) and math.isclose(r.std_dev_population, exact.std_dev_population, rel_tol=1e-6, abs_tol=1e-9)
                values = sorted(float(v[0]) for v in rows.select(exact.column_name).dropna().collect())
                middle, slack = len(values) / 2, max(1, 0.01 * len(values))
                assert bisect_left(values, r.median) - slack <= middle <= bisect_right(values, r.median) + slack
