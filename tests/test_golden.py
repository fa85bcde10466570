"""Hand-derived results for a small set of tap records.

The eight rows are made up for the test. They exercise card-level
deduplication (one trip per card survives), donors chosen before
deduplication, the NULL donor group inventing a pair, fare truncation, a
missing fare, a card-less row that donates nothing, and an exact repeat.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregate.operators.quality import load_rules
from faregate.plans import analytics, refresh, transit


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def raw_row(tid, card, bank, name, sex, birth, cid, cname, direction, in_id, in_name, in_lat, in_lon, in_seq,
            in_time, out_id, out_name, out_lat, out_lon, out_seq, out_time, fare):
    return (tid, card, bank, name, sex, birth, cid, cname, direction, in_id, in_name, in_lat, in_lon, in_seq,
            ts(in_time) if in_time else None, out_id, out_name, out_lat, out_lon, out_seq,
            ts(out_time) if out_time else None, fare)


ROWS = [
    raw_row("T1", 101, "bankA", "Holder 1", "M", 1990, "9", "Blue", 0, "S1", "Alpha", -6.1, 106.1, 1,
            "2023-04-03 06:00:00", "S2", "Beta", -6.2, 106.2, 2, "2023-04-03 06:30:00", 3500.0),
    raw_row("T2", 101, "bankA", "Holder 1", "M", 1990, "10", "Red", 1, "S2", "Beta", -6.2, 106.2, 1,
            "2023-04-03 17:00:00", "S3", "Gamma", -6.3, 106.3, 4, "2023-04-03 17:40:00", 3500.0),
    raw_row("T3", 102, "bankB", "Holder 2", "F", 1985, None, "Red", 0, None, "Beta", -6.2, 106.2, 1,
            "2023-04-01 09:00:00", None, "Gamma", -6.3, 106.3, 4, "2023-04-01 09:20:00", 3500.75),
    raw_row("T4", 103, None, "Holder 3", None, 2000, "9", None, 1, "S1", None, -6.1, 106.1, 1,
            "2023-04-07 23:50:00", "S2", "Beta", -6.2, 106.2, 2, "2023-04-08 00:10:00", None),
    raw_row("T5", 104, "bankA", "Holder 4", "X", 1970, None, None, 0, "S3", "Gamma", -6.3, 106.3, 2,
            "2023-04-02 10:00:00", None, None, None, None, None, None, 20000.0),
    raw_row("T6", None, "bankA", "Holder 5", "M", 1960, "77", "Green", 0, "S9", "Omega", -6.9, 106.9, 1,
            "2023-04-04 08:00:00", "S1", "Alpha", -6.1, 106.1, 3, "2023-04-04 08:30:00", 3500.0),
    raw_row("T7", 105, "bankB", "Holder 6", "F", 1995, "77", None, 0, "S1", "Alpha", -6.1, 106.1, 1,
            "2023-04-03 08:00:00", "S3", "Gamma", -6.3, 106.3, 5, "2023-04-03 08:45:00", 0.0),
]
ROWS.append(ROWS[-1])


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, transit.RAW_SCHEMA)


def repaired(df):
    cols = ["transaction_id", "corridor_id", "corridor_name", "tap_in_id", "tap_in_name",
            "tap_out_id", "tap_out_name", "payment_amount"]
    return sorted(tuple(r) for r in df.select(cols).collect())


def test_staging_default(raw):
    stg = transit.stage_trips(raw)
    assert stg.columns == transit.STAGING_COLUMNS
    assert repaired(stg) == [
        ("T1", "9", "Blue", "S1", "Alpha", "S2", "Beta", 3500),
        ("T3", "10", "Red", "S2", "Beta", "S3", "Gamma", 3500),
        ("T4", "9", "Blue", "S1", "Alpha", "S2", "Beta", 0),
        ("T5", "9", "Red", "S3", "Gamma", "-1", "Gamma", 20000),
        ("T7", "77", "Unknown Route", "S1", "Alpha", "S3", "Gamma", 0),
    ]


def test_staging_corrected(raw):
    stg = transit.stage_trips(raw, transit.CORRECTED)
    got = {r[0]: r for r in repaired(stg)}
    assert sorted(got) == ["T1", "T2", "T3", "T4", "T5", "T7"]
    assert got["T5"] == ("T5", "-1", "Unknown Route", "S3", "Gamma", "-1", "Unknown Tap out Name", 20000)
    assert got["T3"][1] == "10"


def test_window_and_lookup_repairs_agree(raw):
    from faregate.operators.cleaning import repair_pairs

    kept = transit.cardholder_rows(raw)
    for null_group in (True, False):
        a = repair_pairs(kept, transit.REPAIR_PAIRS, null_group, method="window")
        b = repair_pairs(kept, transit.REPAIR_PAIRS, null_group, method="lookup")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_dim_station(raw):
    dim = transit.dim_station(transit.stage_trips(raw))
    assert sorted(tuple(r) for r in dim.collect()) == [
        ("-1", "Unknown/Glitch Station", "9", "Red", None, None),
        ("S1", "Alpha", "9", "Unknown Route", -6.1, 106.1),
        ("S2", "Beta", "9", "Red", -6.2, 106.2),
        ("S3", "Gamma", "9", "Unknown Route", -6.3, 106.3),
    ]


def test_other_dimensions(raw):
    stg = transit.stage_trips(raw)
    cards = {r.card_id: r.card_bank_name for r in transit.dim_cards(stg).collect()}
    assert sorted(cards) == [101, 102, 103, 104, 105] and cards[103] is None
    days = transit.dim_date(stg).collect()
    assert [(r.date_key.day, r.day_name, r.is_weekend) for r in days] == [
        (1, "Saturday", True), (2, "Sunday", True), (3, "Monday", False),
        (7, "Friday", False), (8, "Saturday", True),
    ]
    assert sorted(tuple(r) for r in transit.dim_corridor(stg).collect()) == [
        ("10", "Red"), ("77", "Unknown Route"), ("9", "Red"),
    ]


def test_dashboards(raw):
    stg = transit.stage_trips(raw)
    fct = transit.fct_transaction(stg)
    daily = {r.date_key.day: (r.revenue, r.trips) for r in analytics.daily_revenue(fct).collect()}
    assert daily == {1: (3500, 1), 2: (20000, 1), 3: (3500, 2), 7: (0, 1)}
    corrected = transit.fct_transaction(transit.stage_trips(raw, transit.CORRECTED))
    assert {r.date_key.day: r.revenue for r in analytics.daily_revenue(corrected).collect()}[3] == 7000
    split = {r.is_weekend: (r.revenue, r.trips) for r in analytics.weekend_vs_weekday(fct, transit.dim_date(stg)).collect()}
    assert split == {True: (23500, 2), False: (3500, 3)}
    corridors = analytics.busiest_corridors(transit.fct_transaction_corridor(stg), transit.dim_corridor(stg))
    assert [tuple(r) for r in corridors.collect()] == [("9", "Red", 3), ("10", "Red", 1), ("77", "Unknown Route", 1)]
    stops = analytics.busiest_stops(fct, transit.dim_station(stg), "tap_in")
    assert [tuple(r) for r in stops.collect()] == [("S1", "Alpha", 3), ("S2", "Beta", 1), ("S3", "Gamma", 1)]


def test_star_suite_without_writes(spark, raw, data_dir):
    rules = spark.read.parquet(f"{data_dir}/sf0.001/check_rules.parquet")
    report = {r.rule_id: r for r in refresh.refresh(raw, rules, None).collect()}
    assert len(report) == 22
    statuses = sorted(r.status for r in report.values())
    assert statuses.count("pass") == 19 and statuses.count("warn") == 3
    warned = sorted((r.model, r.column_name) for r in report.values() if r.status == "warn")
    assert warned == [("fct_transaction", "customer_gender"), ("staging", "card_bank_name"), ("staging", "customer_gender")]


def test_repeated_code_stops_the_gate(spark, raw, data_dir):
    rules = spark.read.parquet(f"{data_dir}/sf0.001/check_rules.parquet")
    clash = raw.withColumn("transID", F.when(F.col("transID") == "T3", "T1").otherwise(F.col("transID")))
    report = {r.rule_id: r for r in refresh.refresh(clash, rules, None).collect()}
    unique = [r for r in report.values() if r.model == "staging" and r.test == "unique"][0]
    assert (unique.failures, unique.status) == (1, "error")
    gold = [r for r in report.values() if r.model != "staging"]
    assert all(r.status == "skipped" and r.failures is None for r in gold)


def test_missing_tap_in_time_fails_the_fact_date_check(spark, raw, data_dir):
    rules = spark.read.parquet(f"{data_dir}/sf0.001/check_rules.parquet")
    assert len(load_rules(rules, "star")) == 22
    blank = raw.withColumn("tapInTime", F.when(F.col("transID") == "T3", None).otherwise(F.col("tapInTime")))
    report = {r.rule_id: r for r in refresh.refresh(blank, rules, None).collect()}
    date_checks = {r.test: r for r in report.values() if r.model == "fct_transaction" and r.column_name == "date_key"}
    assert date_checks["not_null"].status == "error" and date_checks["not_null"].failures == 1
    assert date_checks["relationships"].status == "pass"


def test_empty_delivery_gives_empty_tables_and_passing_checks(spark, data_dir):
    empty = spark.createDataFrame([], transit.RAW_SCHEMA)
    stg = transit.stage_trips(empty)
    assert stg.count() == 0 and transit.dim_station(stg).count() == 0
    rules = spark.read.parquet(f"{data_dir}/sf0.001/check_rules.parquet")
    report = refresh.refresh(empty, rules, None).collect()
    assert len(report) == 22 and all(r.status == "pass" and r.failures == 0 for r in report)


def test_station_orphans_edge_cases(spark, raw):
    from faregate.plans.reports import check_station_orphans

    stg = transit.stage_trips(raw)
    fct, stations = transit.fct_transaction(stg), transit.dim_station(stg)

    def orphan_roles(parent):
        return sorted(r.role for r in check_station_orphans(fct, parent).collect())

    assert orphan_roles(stations) == []
    without_s1 = stations.where(F.col("station_id") != "S1")
    assert orphan_roles(without_s1) == ["tap_in"] * 3
    null_key = spark.createDataFrame([(None,)], "station_id string")
    assert orphan_roles(without_s1.select("station_id").unionByName(null_key)) == ["tap_in"] * 3
    assert orphan_roles(stations.limit(0)) == ["tap_in"] * 5 + ["tap_out"] * 5
