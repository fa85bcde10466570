"""Running fare income per tap-in day, updated as tap rows arrive.

Exact repeats of a row are counted once (a streaming ``dropDuplicates`` over
the whole row), rows without a card or tap-in time are ignored, and a row
counts in its own tap-in day however late it arrives: there is no watermark,
so no late row is ever dropped. The price is state: the deduplication keeps
one entry per distinct row, so the query runs on the RocksDB state store,
which keeps it on local disk instead of the JVM heap. The provider is
recorded in the checkpoint when the query first starts; restarts reuse it.
A batch adds its changes to the checkpoint; the whole state is stored only now
and then, as its copies would soon outweigh the taps.

Progress lives in the checkpoint folder: after a restart the query resumes
from its last committed batch with its state, so nothing is counted twice.
Each batch publishes the complete (small: one row per day) result in a folder
of its own, so re-running a batch after a failure is harmless and a write that
is cut off leaves the previous result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.calendar import calendar_day
from faregate.functions.values import whole_amount
from faregate.plans.transit import RAW_COLUMNS, RAW_SCHEMA
from faregate.sources.tables import read_if_written
from faregate.streaming.landing import ANY_FILE_AGE

RESULT_SCHEMA = "date_key date, revenue bigint, trips bigint"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_SETTING = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def state_store(spark: SparkSession, provider: str | None) -> Iterator[None]:
    """Start queries inside the block with ``provider``, whose batches store only changes; restore the settings after."""
    if provider is None:
        yield
        return
    settings = {STATE_STORE_SETTING: provider, CHANGELOG_SETTING: "true"}
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def daily_revenue_updates(taps: DataFrame) -> DataFrame:
    """Streaming (or batch) daily revenue over distinct whole tap rows."""
    rows = taps.where(F.col("payCardID").isNotNull() & F.col("tapInTime").isNotNull())
    distinct_rows = rows.dropDuplicates(RAW_COLUMNS)
    return distinct_rows.groupBy(calendar_day("tapInTime").alias("date_key")).agg(
        F.sum(whole_amount("payAmount")).cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("trips"),
    )


def read_result(spark: SparkSession, output: str) -> DataFrame:
    """The result of the last batch that was published whole."""
    published = read_if_written(spark, output, f"{RESULT_SCHEMA}, batch_id int")
    last = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == (-1 if last is None else last)).drop("batch_id")


def run_daily_revenue(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    state_provider: str | None = ROCKSDB_STATE_STORE,
) -> DataFrame:
    """Process the Parquet tap files under ``source`` that are new since the last run.

    ``until_caught_up`` processes everything available and stops (a
    scheduled run); otherwise the query keeps running and is returned
    through the active streams of the session. ``state_provider=None`` keeps
    the session's state store. Returns the current result.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = daily_revenue_updates(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")  # a row for each day

    writer = (
        updates.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    with state_store(spark, state_provider):
        query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        query.awaitTermination()
    return read_result(spark, output)
