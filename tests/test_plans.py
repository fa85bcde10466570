"""Plan shape: the work stays in the JVM and partitions the way it should."""

from __future__ import annotations

import pytest

from faregate.plans import jobs


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    "stage_trips", "stage_trips_corrected", "daily_revenue", "weekend_vs_weekday", "busiest_corridors",
    "busiest_stops_both", "trips_with_stations", "trips_with_dimensions", "check_station_orphans",
    "check_card_relationship", "card_trip_loss", "profile_bronze", "profile_bronze_approx",
    "quarantine_lines", "observed_dates_raw", "check_raw_quality",
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udfs_and_no_nested_loop_joins(spark, data_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert slow not in plan, f"{name} plans {slow}"


def test_deduplication_limits_before_the_shuffle(spark, data_dir):
    plan = executed_plan(jobs.deduplicate_by_card(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_card_level_work_does_not_shuffle_twice(spark, data_dir):
    """Cards come out of staging partitioned by card, so the card dimension and
    the card relationship check add no exchange of their own."""
    plan = executed_plan(jobs.dim_cards(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(payCardID") + plan.count("Exchange hashpartitioning(card_id") == 1


def test_filters_reach_the_scan(spark, data_dir):
    plan = executed_plan(jobs.require_card(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(payCardID)]" in plan


def test_narrow_jobs_read_only_their_columns(spark, data_dir):
    plan = executed_plan(jobs.cast_fare(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<transID:string,payAmount:double>" in plan


def test_donors_come_from_one_scan(spark, data_dir):
    from faregate.operators.cleaning import pair_donors

    taps = spark.read.parquet(f"{data_dir}/sf0.001/taps.parquet")
    pairs = [("corridorID", "corridorName"), ("tapInStops", "tapInStopsName"), ("tapOutStops", "tapOutStopsName")]
    assert executed_plan(pair_donors(taps, pairs)).count("FileScan") == 1
