"""Every version of each trip with the time it was valid, to reproduce past reports.

Each delivery is stored as one part, as it came. What was valid when follows
from all parts together, so the order in which deliveries are stored doesn't
matter, and storing one again replaces its own part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.plans.incremental import column_of
from faregate.plans.transit import RAW_COLUMNS, RAW_SCHEMA
from faregate.sources.versions import PART, PartedTables

DELIVERED = "delivered_trips"
SCHEMA = "arrival_no bigint, delivered_at timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)


def store_delivery(tables: PartedTables, delivery: DataFrame, name: object) -> None:
    """Add the rows of one delivery to the history; rows without a trip code are left out."""
    rows = delivery.where("transID IS NOT NULL").select("arrival_no", F.col("delivered_at").cast("timestamp_ntz"), *RAW_COLUMNS)
    tables.switch({DELIVERED: tables.write(DELIVERED, rows.withColumn(PART, F.lit(str(name))))}, {DELIVERED: [str(name)]}, [name])


def store_new_deliveries(tables: PartedTables, feed: DataFrame, delivery: str = "delivery_id") -> None:
    """Store the deliveries of a feed that the history doesn't have yet, one at a time."""
    for name in sorted(set(column_of(feed.select(delivery))) - {*tables.applied}):
        store_delivery(tables, feed.where(F.col(delivery) == name), name)


def trip_versions(tables: PartedTables) -> DataFrame:
    """The raw columns of each version of a trip, its ``version_no`` and when it was valid.

    A row that repeats the state before it opens no version; a return to an earlier state does.
    """
    trip = Window.partitionBy("transID").orderBy("arrival_no")
    state = F.struct(*RAW_COLUMNS)
    rows = tables.read(DELIVERED, SCHEMA).withColumn("changed", ~state.eqNullSafe(F.lag(state).over(trip)))
    opened = rows.where("changed").withColumns({"version_no": F.row_number().over(trip).cast("bigint"), "valid_to": F.lead("delivered_at").over(trip)})
    return opened.select("transID", "version_no", F.col("delivered_at").alias("valid_from"), "valid_to", *[c for c in RAW_COLUMNS if c != "transID"])


def trips_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """All trips as they stood at a time, deliveries of that very moment included."""
    at = F.lit(time).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(RAW_COLUMNS)
