"""Running fare income per tap-in day that follows trips which are sent again.

A trip's newest version, by its number of arrival, replaces the ones before: its
old fare and day are taken out and the new ones go in. For that the stream
keeps, for each trip, the number, day and fare of the version that counts. An
older version that comes late changes nothing. Trips are kept in a fixed number
of buckets, by a hash of their codes, so that each call compares many trips at once.

Each batch stores only its changes by day, in a folder of its own, so a batch
that is repeated after a failure replaces its own changes. The running result
is the sum of all changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faregate.functions.calendar import calendar_day
from faregate.functions.values import whole_amount
from faregate.plans.transit import RAW_SCHEMA
from faregate.sources.tables import read_if_written
from faregate.streaming.landing import ANY_FILE_AGE
from faregate.streaming.revenue import ROCKSDB_STATE_STORE, state_store

FEED_SCHEMA = "arrival_no bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
CHANGES_SCHEMA = "date_key date, revenue bigint, trips bigint"
BUCKETS = 1024
VERSION_COLUMNS = {"transID": pa.string(), "arrival_no": pa.int64(), "day": pa.int32(), "fare": pa.int64()}


def trip_versions(deliveries: DataFrame) -> DataFrame:
    """What counts of each delivered row: a missing card or tap-in time leaves it without a day, a number since 1970."""
    counts = F.col("payCardID").isNotNull()
    return deliveries.where(F.col("transID").isNotNull()).select(
        "transID", "arrival_no", F.when(counts, F.unix_date(calendar_day("tapInTime"))).alias("day"), whole_amount("payAmount").cast("bigint").alias("fare")
    )


def pack(versions: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(versions, pa.schema(VERSION_COLUMNS), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(stored: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(stored).read_pandas()


def changes_of_bucket(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Replace the versions that count where newer ones came, and give the differences by day."""
    known = unpack(state.get[0]) if state.exists else None
    newest = None if known is None else known.assign(came=False)
    for rows in deliveries:
        versions = pd.concat([newest, rows[[*VERSION_COLUMNS]].assign(came=True)], ignore_index=True)
        newest = versions.sort_values("arrival_no", ascending=False, kind="stable").drop_duplicates("transID")
    if newest is None or not newest["came"].any():
        return
    state.update((pack(newest[[*VERSION_COLUMNS]]),))
    changes = [newest[newest["came"]].assign(trips=1)]
    if known is not None:
        gone = known[known["transID"].isin(changes[0]["transID"])]
        changes.append(gone.assign(fare=-gone["fare"], trips=-1))
    found = pd.concat(changes)[["day", "fare", "trips"]].dropna().astype("int64").groupby("day", as_index=False).sum()
    if len(found):
        yield found


def revenue_changes(deliveries: DataFrame) -> DataFrame:
    """A stream of changes in income and trips by day, from a stream of delivered trip versions."""
    versions = trip_versions(deliveries).withColumn("bucket", F.pmod(F.xxhash64("transID"), F.lit(BUCKETS)))
    changes = versions.groupBy("bucket").applyInPandasWithState(changes_of_bucket, "day bigint, fare bigint, trips bigint", "versions binary", "append", GroupStateTimeout.NoTimeout)
    return changes.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date_key"), F.col("fare").alias("revenue"), "trips")


def by_day(changes: DataFrame) -> DataFrame:
    return changes.groupBy("date_key").agg(F.sum("revenue").alias("revenue"), F.sum("trips").alias("trips"))


def read_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The running result: income and trips of each day that has any."""
    return by_day(read_if_written(spark, output, CHANGES_SCHEMA)).where("trips > 0")


def run_revenue_corrections(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> DataFrame:
    """Process the Parquet deliveries under ``source`` that are new since the last run; return the running result.

    ``until_caught_up=False`` keeps the query running, as one of the session's active streams.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        by_day(batch).coalesce(1).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")  # a row for each day

    writer = revenue_changes(reader.parquet(source)).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    with state_store(spark, ROCKSDB_STATE_STORE):
        query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        query.awaitTermination()
    return read_revenue(spark, output)
