"""The daily refresh with real table writes, into a scratch folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from faregate.operators.quality import orphans
from faregate.plans import jobs, refresh, transit

from conftest import rows_of

GOLD = ["dim_cards", "dim_station", "dim_date", "fct_transaction"]


def snapshot(spark, database):
    return {t: rows_of(spark.table(f"{database}.{t}").collect()) for t in GOLD}


def test_rerun_gives_identical_tables_and_a_closed_gate_leaves_gold_alone(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    taps, rules = jobs.read_taps(spark, folder), jobs.read_check_rules(spark, folder)
    target = refresh.Target("refresh_test", root=scratch)

    first = refresh.refresh(taps, rules, target).collect()
    assert len(first) == 22 and all(r.status != "skipped" for r in first)
    before = snapshot(spark, "refresh_test")
    assert all(before[t] for t in GOLD)
    refresh.refresh(taps, rules, target).collect()
    assert snapshot(spark, "refresh_test") == before

    # Made-up damage: every trip code becomes the same value, so the staging
    # uniqueness check errors and gold must not be rebuilt.
    broken = taps.withColumn("transID", F.lit("SAME"))
    report = refresh.refresh(broken, rules, target).collect()
    assert any(r.model == "staging" and r.status == "error" for r in report)
    assert all(r.status == "skipped" for r in report if r.model != "staging")
    assert snapshot(spark, "refresh_test") == before
    audit = spark.table("refresh_test.audit_01_staging_unique_transaction_id").collect()
    cards = taps.where("payCardID IS NOT NULL").select("payCardID").distinct().count()
    assert len(audit) == cards and {r.transaction_id for r in audit} == {"SAME"}
    assert set(transit.STAGING_COLUMNS) == set(audit[0].asDict())  # whole trips
    assert spark.table("refresh_test_staging").count() == taps.where("payCardID IS NOT NULL").select("payCardID").distinct().count()


def test_card_tables_join_without_a_shuffle(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    target = refresh.Target("refresh_buckets", root=scratch)
    refresh.refresh(jobs.read_taps(spark, folder), jobs.read_check_rules(spark, folder), target, normalized=True).collect()
    fct, cards = spark.table("refresh_buckets.fct_transaction"), spark.table("refresh_buckets.dim_cards")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = orphans(fct, "card_id", cards, "card_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_failing_trips_are_those_of_the_audit(spark, data_dir):
    folder = f"{data_dir}/odd"
    trips = jobs.check_failing_trips(spark, folder)
    counted = trips.groupBy("rule_id", "offending_value").count()
    assert rows_of(counted.collect()) == rows_of(jobs.check_failure_audit(spark, folder).collect())
    staged = transit.stage_trips(jobs.read_taps(spark, folder))
    missing = {r.card_id for r in staged.where("transaction_id IS NULL").collect()}
    found = {r.card_id for r in trips.where("offending_value IS NULL AND column_name = 'transaction_id' AND model = 'staging'").collect()}
    assert missing and found == missing
