"""Invariants over real deliveries: order independence, untouched values, unique keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregate.plans import jobs, transit

from conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def taps(request, spark, data_dir):
    return jobs.read_taps(spark, f"{data_dir}/{request.param}")


@pytest.mark.parametrize("options", [transit.DEFAULT, transit.CORRECTED], ids=["default", "corrected"])
def test_staging_ignores_row_order_and_partitioning(taps, options):
    shuffled = taps.repartition(7).orderBy(F.rand(seed=3))
    assert rows_of(transit.stage_trips(taps, options).collect()) == rows_of(
        transit.stage_trips(shuffled, options).collect()
    )


def test_repairs_never_change_a_non_null_value(taps):
    staged = transit.stage_trips_with_raw(taps)
    for staged_col, raw_col in [
        ("corridor_id", "corridorID"), ("corridor_name", "corridorName"),
        ("tap_in_id", "tapInStops"), ("tap_in_name", "tapInStopsName"),
        ("tap_out_id", "tapOutStops"), ("tap_out_name", "tapOutStopsName"),
    ]:
        changed = staged.where(F.col(f"raw_{raw_col}").isNotNull() & (F.col(staged_col) != F.col(f"raw_{raw_col}")))
        assert changed.count() == 0, staged_col


def test_dimension_keys_are_unique_and_present(taps):
    stg = transit.stage_trips(taps)
    for dim, key in [
        (transit.dim_cards(stg), "card_id"), (transit.dim_station(stg), "station_id"),
        (transit.dim_date(stg), "date_key"), (transit.dim_corridor(stg), "corridor_id"),
    ]:
        counts = dim.groupBy(key).count()
        assert counts.where(F.col(key).isNull() | (F.col("count") > 1)).count() == 0


def test_joins_keep_every_fact_row(taps):
    stg = transit.stage_trips(taps)
    fct = transit.fct_transaction(stg)
    from faregate.plans.analytics import trips_with_stations

    assert trips_with_stations(fct, transit.dim_station(stg)).count() == fct.count()
