"""Folder-level jobs: each reads one delivery folder and returns a DataFrame.

A delivery folder holds the fare system's tables as Parquet:
``taps.parquet`` (typed raw tap records, the bronze input),
``tap_lines.parquet`` (the landed CSV exports, one row per physical line),
``tap_deliveries.parquet`` (tap records by delivery, with trips sent again)
and ``check_rules.parquet`` (the declared data-quality checks).

Jobs that write tables put them under the session's warehouse folder
(``spark.sql.warehouse.dir``) with explicit locations, so every run fully
replaces them. Checkpoints go to the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.values import whole_amount
from faregate.operators import cleaning, running_profile
from faregate.operators.joins import checkpoint_folder, intermediate_copies, materialize
from faregate.operators.profiling import profile
from faregate.plans import analytics, history, incremental, journeys, refresh, release, reports, staging_view, transit
from faregate.sources import landed
from faregate.sources.tables import load_bronze, table_location, write_table
from faregate.sources.versions import PartedTables

TAPS = "taps.parquet"
TAP_LINES = "tap_lines.parquet"
CHECK_RULES = "check_rules.parquet"
TAP_DELIVERIES = "tap_deliveries.parquet"

DATABASE = "faregate"
BRONZE_TABLE = f"{DATABASE}.bronze_taps"
LANDED_BRONZE_TABLE = f"{DATABASE}.bronze_taps_landed"
INFERRED_BRONZE_TABLE = f"{DATABASE}.bronze_taps_inferred"
VIEWED_BRONZE_TABLE = f"{DATABASE}.bronze_taps_viewed"
STAGING_VIEW = f"{DATABASE}.staging_view"
QUARANTINE_TABLE = f"{DATABASE}.quarantine_lines"


def read_taps(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{TAPS}").select(transit.RAW_COLUMNS)


def read_tap_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{TAP_LINES}")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{TAP_DELIVERIES}")


def read_check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{CHECK_RULES}")


def staging(spark: SparkSession, folder: str, options: transit.StagingOptions = transit.DEFAULT) -> DataFrame:
    return transit.stage_trips(read_taps(spark, folder), options)


def staging_checkpoint(spark: SparkSession, folder: str, options: transit.StagingOptions = transit.DEFAULT) -> DataFrame:
    """Staging written once to the checkpoint folder, for jobs that read it several times."""
    return materialize(staging(spark, folder, options))


# Cleaning steps, each on its own.


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return transit.staging_renames(read_taps(spark, folder))


def cast_fare(spark: SparkSession, folder: str) -> DataFrame:
    return read_taps(spark, folder).select(
        F.col("transID").alias("transaction_id"),
        F.col("payAmount").alias("raw_amount"),
        whole_amount("payAmount").alias("payment_amount"),
    )


def require_card(spark: SparkSession, folder: str) -> DataFrame:
    return transit.cardholder_rows(read_taps(spark, folder))


def impute_corridor_name(spark: SparkSession, folder: str) -> DataFrame:
    kept = transit.cardholder_rows(read_taps(spark, folder))
    filled = cleaning.impute_from_group(kept, "corridorName", "corridorID", null_group=True)
    return filled.select(
        F.col("transID").alias("transaction_id"),
        F.col("corridorID").alias("corridor_id"),
        F.col("corridorName").alias("corridor_name"),
    )


REPAIRED_NAMES = [
    ("transID", "transaction_id"),
    ("corridorID", "corridor_id"),
    ("corridorName", "corridor_name"),
    ("tapInStops", "tap_in_id"),
    ("tapInStopsName", "tap_in_name"),
    ("tapOutStops", "tap_out_id"),
    ("tapOutStopsName", "tap_out_name"),
]


def repair_pairs(spark: SparkSession, folder: str) -> DataFrame:
    kept = transit.cardholder_rows(read_taps(spark, folder))
    repaired = cleaning.repair_pairs(kept, transit.REPAIR_PAIRS, null_group=True)
    return cleaning.rename_columns(repaired, REPAIRED_NAMES)


def fill_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_unknown(repair_pairs(spark, folder), transit.SENTINELS)


def deduplicate_by_card(spark: SparkSession, folder: str) -> DataFrame:
    kept = transit.cardholder_rows(read_taps(spark, folder))
    return transit.deduplicate_taps(kept, "card_id")


def deduplicate_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return transit.deduplicate_taps(read_taps(spark, folder), "transaction_id")


# Staging and gold models.


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    return staging(spark, folder)


def stage_trips_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return staging(spark, folder, transit.CORRECTED)


def dim_cards(spark: SparkSession, folder: str) -> DataFrame:
    return transit.dim_cards(staging(spark, folder))


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    return transit.dim_station(staging(spark, folder))


def dim_station_geo(spark: SparkSession, folder: str) -> DataFrame:
    return transit.dim_station_geo(staging(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return transit.dim_date(staging(spark, folder))


def dim_corridor(spark: SparkSession, folder: str) -> DataFrame:
    return transit.dim_corridor(staging(spark, folder))


def fct_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return transit.fct_transaction(staging(spark, folder))


def fct_transaction_corridor(spark: SparkSession, folder: str) -> DataFrame:
    return transit.fct_transaction_corridor(staging(spark, folder))


def stack_station_roles(spark: SparkSession, folder: str) -> DataFrame:
    sightings = transit.station_sightings(
        staging(spark, folder),
        shared=("card_id", "transaction_id", "corridor_id", "corridor_name"),
        role_col="role",
    )
    return sightings.select(
        "card_id", "role", "transaction_id", "station_id", "station_name",
        "station_latitude", "station_longitude", "corridor_id", "corridor_name",
    )


# Dashboards.


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(transit.fct_transaction(staging(spark, folder)))


def daily_revenue_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(transit.fct_transaction(staging(spark, folder, transit.CORRECTED)))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.weekend_vs_weekday(transit.fct_transaction(stg), transit.dim_date(stg))


def busiest_corridors(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.busiest_corridors(transit.fct_transaction_corridor(stg), transit.dim_corridor(stg))


def revenue_by_corridor(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.revenue_by_corridor(transit.fct_transaction_corridor(stg), transit.dim_corridor(stg))


def busiest_stops_tap_in(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.busiest_stops(transit.fct_transaction(stg), transit.dim_station(stg), "tap_in")


def busiest_stops_tap_out(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.busiest_stops(transit.fct_transaction(stg), transit.dim_station(stg), "tap_out")


def busiest_stops_both(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.busiest_stops(transit.fct_transaction(stg), transit.dim_station(stg), "both")


def gender_by_corridor(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.gender_by_corridor(transit.fct_transaction_corridor(stg), transit.dim_corridor(stg))


def card_bank_share(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.card_bank_share(transit.fct_transaction(stg), transit.dim_cards(stg))


def hourly_tap_profile(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return analytics.hourly_tap_profile(stg, transit.dim_date(stg))


def origin_destination_trips(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.origin_destination_trips(transit.fct_transaction(staging(spark, folder)))


def trips_with_stations(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging_checkpoint(spark, folder)
    return analytics.trips_with_stations(transit.fct_transaction(stg), transit.dim_station(stg))


def trips_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging_checkpoint(spark, folder)
    return analytics.trips_with_dimensions(
        transit.fct_transaction_corridor(stg), transit.dim_cards(stg), transit.dim_date(stg), transit.dim_corridor(stg)
    )


def corridor_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.corridor_peak_load(staging(spark, folder, transit.CORRECTED))


def infer_missing_tap_outs(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.infer_missing_tap_outs(staging(spark, folder, transit.CORRECTED))


def linked_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.linked_journeys(staging(spark, folder, transit.CORRECTED))


def bridge_corridor_station(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.bridge_corridor_station(staging(spark, folder, transit.CORRECTED))


def snapshot_trips(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store every delivery that the history under ``store`` doesn't have yet; return all versions of all trips.

    By default the history starts anew in the checkpoint folder.
    """
    feed = read_deliveries(spark, folder)
    tables = PartedTables(spark, store or f"{checkpoint_folder(feed)}/trip-history-{uuid.uuid4().hex}")
    history.store_new_deliveries(tables, feed)
    return history.trip_versions(tables)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.revenue_restatements(read_deliveries(spark, folder))


# Checks and reports.


def check_unique_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_unique_transaction(staging(spark, folder))


def check_unique_raw_transid(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_unique_raw_transid(read_taps(spark, folder))


def check_not_null_staging(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_not_null_staging(staging(spark, folder))


def check_accepted_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_accepted_gender(staging(spark, folder))


def check_station_orphans(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging_checkpoint(spark, folder)
    return reports.check_station_orphans(transit.fct_transaction(stg), transit.dim_station(stg))


def check_date_relationship(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging_checkpoint(spark, folder)
    return reports.check_date_relationship(transit.fct_transaction(stg), transit.dim_date(stg))


def check_card_relationship(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging(spark, folder)
    return reports.check_card_relationship(transit.fct_transaction(stg), transit.dim_cards(stg))


def check_corridor_relationship(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging_checkpoint(spark, folder)
    return reports.check_corridor_relationship(transit.fct_transaction_corridor(stg), transit.dim_corridor(stg))


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    # The four dimensions share one plan, and Spark reuses the staging exchange.
    return reports.check_dimension_keys(staging(spark, folder))


def check_raw_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_raw_quality(read_taps(spark, folder))


def observed_dates_raw(spark: SparkSession, folder: str) -> DataFrame:
    return reports.observed_dates_raw(read_taps(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_taps(spark, folder)
    stg = staging(spark, folder)
    return reports.layer_reconciliation(raw, stg, transit.fct_transaction(stg))


def imputation_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.imputation_report(transit.stage_trips_with_raw(read_taps(spark, folder)))


def card_trip_loss(spark: SparkSession, folder: str) -> DataFrame:
    return reports.card_trip_loss(read_taps(spark, folder))


def profile_bronze(spark: SparkSession, folder: str) -> DataFrame:
    return profile(read_taps(spark, folder))


def profile_bronze_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile(read_taps(spark, folder), approx=True)


def profile_by_delivery(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Summarize the deliveries that ``store`` has no summary of yet; return the profile after each delivery.

    By default the summaries start anew in the checkpoint folder.
    """
    feed = read_deliveries(spark, folder)
    tables = PartedTables(spark, store or f"{checkpoint_folder(feed)}/delivery-profiles-{uuid.uuid4().hex}")
    new = sorted(set(incremental.column_of(feed.select("delivery_id"))) - {*tables.applied})
    if new:
        summaries = running_profile.summarize(feed.where(F.col("delivery_id").isin(new)), transit.RAW_COLUMNS)
        parts = tables.write("profiles", summaries.withColumn("part", F.col("delivery").cast("string")))
        tables.switch({"profiles": parts}, {}, new)
    return running_profile.running_profile(tables.read("profiles", running_profile.SUMMARY_SCHEMA))


# Loads and the daily refresh.


def bronze_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the bronze table with the tap records exactly as received."""
    taps = spark.read.parquet(f"{folder.rstrip('/')}/{TAPS}")
    return load_bronze(taps, BRONZE_TABLE, table_location(spark, BRONZE_TABLE))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine = landed.load_lines(read_tap_lines(spark, folder), transit.RAW_SCHEMA)
    return quarantine


def ingest_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line and column of the landed exports, with types inferred from their text."""
    return landed.read_exports_inferred(read_tap_lines(spark, folder))


def ingest_inferred_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed exports into a bronze table with inferred types; list its values by line and column."""
    with intermediate_copies(spark):
        rows = landed.read_exports_inferred(read_tap_lines(spark, folder), ("bigint", "double", "timestamp_ntz"), located=True)
        bronze = load_bronze(rows, INFERRED_BRONZE_TABLE, table_location(spark, INFERRED_BRONZE_TABLE))
    return landed.values_by_column(bronze)


def ingest_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed exports into bronze with the fixed schema; quarantine the rest.

    Lines are parsed once into the checkpoint folder; the bronze and
    quarantine tables are both written from that copy.
    """
    with intermediate_copies(spark):
        fated = materialize(landed.classify(read_tap_lines(spark, folder), landed.parsing(transit.RAW_SCHEMA)))
        loaded = fated.where(F.col("__fate") == "loaded").select(transit.RAW_COLUMNS)
        quarantine = fated.where(~F.col("__fate").isin("loaded", "skipped")).select(
            "file_name", "line_no", "line", F.col("__fate").alias("reason")
        )
        write_table(quarantine, QUARANTINE_TABLE, table_location(spark, QUARANTINE_TABLE))
        return load_bronze(loaded, LANDED_BRONZE_TABLE, table_location(spark, LANDED_BRONZE_TABLE))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh(
        read_taps(spark, folder), read_check_rules(spark, folder), refresh.Target("faregate_star")
    )


def daily_refresh_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh(
        read_taps(spark, folder), read_check_rules(spark, folder), refresh.Target("faregate_star_corrected"),
        options=transit.CORRECTED,
    )


def daily_refresh_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh(
        read_taps(spark, folder), read_check_rules(spark, folder), refresh.Target("faregate_normalized"),
        normalized=True,
    )


def incremental_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Apply every delivery that the star schema under ``store`` doesn't have yet; return its trip fact.

    Name a folder to go on where the last run stopped. By default the schema starts anew in the checkpoint folder.
    """
    feed = read_deliveries(spark, folder)
    tables = PartedTables(spark, store or f"{checkpoint_folder(feed)}/star-schema-{uuid.uuid4().hex}")
    incremental.apply_new_deliveries(tables, feed)
    return incremental.fct_transaction(tables)


def release_star_schema(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Release the star schema by the default rules, then by the corrected ones; return what changes in each table.

    ``store`` is the folder of the released tables, by default a new one in the checkpoint folder.
    """
    taps = read_taps(spark, folder)
    tables = PartedTables(spark, store or f"{checkpoint_folder(taps)}/releases-{uuid.uuid4().hex}")
    return release.compare_releases(release.release(tables, taps), release.release(tables, taps, transit.CORRECTED))


def audits(spark: SparkSession, folder: str, database: str) -> list:
    return refresh.audit(read_taps(spark, folder), read_check_rules(spark, folder), refresh.Target(database))


def check_failure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Failing values of the audited checks and how many rows have them."""
    return refresh.audit_report(audits(spark, folder, f"{DATABASE}_audit"), spark)


def check_failing_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips that fail each audited check, to trace and mend them."""
    return refresh.failing_trips(audits(spark, folder, f"{DATABASE}_failing_trips"), spark)


def publish_staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store the taps as bronze, publish staging as a view over them, and read it from another session."""
    load_bronze(read_taps(spark, folder), VIEWED_BRONZE_TABLE, table_location(spark, VIEWED_BRONZE_TABLE))
    staging_view.publish_staging(spark, VIEWED_BRONZE_TABLE, STAGING_VIEW)
    return spark.newSession().table(STAGING_VIEW)
