"""Running revenue over trips that are sent again, against the newest versions counted at once."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faregate.plans import jobs
from faregate.streaming.corrections import BUCKETS, FEED_SCHEMA, by_day, revenue_changes, run_revenue_corrections

from conftest import duckdb_result, rows_of

#: Income and trips per day over the newest version of each trip.
NEWEST_VERSIONS_SQL = """
SELECT CAST(tapInTime AS DATE) AS date_key, CAST(sum(coalesce(trunc(payAmount), 0)) AS BIGINT) AS revenue, count(*) AS trips
FROM (SELECT * FROM tap_deliveries WHERE transID IS NOT NULL QUALIFY row_number() OVER (PARTITION BY transID ORDER BY arrival_no DESC) = 1)
WHERE payCardID IS NOT NULL AND tapInTime IS NOT NULL
GROUP BY ALL"""


@pytest.mark.parametrize("newest_first", [False, True])
def test_order_and_restarts_dont_matter(spark, data_dir, scratch, newest_first):
    folder = f"{data_dir}/sf0.001"
    feed = jobs.read_deliveries(spark, folder)
    parts = feed.select("*", F.ntile(3).over(Window.orderBy("arrival_no")).alias("file"))
    run = lambda: run_revenue_corrections(spark, f"{scratch}/source", f"{scratch}/checkpoint", f"{scratch}/result", max_files_per_trigger=1)
    for file in (3, 1, 2) if newest_first else (1, 2, 3):
        parts.where(F.col("file") == file).drop("file").coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        found = run()  # a run for each file, going on from the last one's state
    assert rows_of(found.collect()) == duckdb_result(folder, NEWEST_VERSIONS_SQL)[1]
    assert rows_of(run().collect()) == rows_of(found.collect())


def test_a_moved_trip_leaves_its_day(spark, scratch):
    """Made-up trips: one moves to the next day, one loses its card, one comes back with an older version."""
    def deliver(*trips):
        rows = spark.createDataFrame(trips, "arrival_no long, transID string, payCardID long, day string, payAmount double")
        known = {"arrival_no", "transID", "payCardID", "payAmount"}
        columns = [f.split(" ") for f in FEED_SCHEMA.split(", ")]
        rows.select(*[F.col("day").cast(t).alias(c) if c == "tapInTime" else F.col(c) if c in known else F.lit(None).cast(t).alias(c) for c, t in columns]).coalesce(1).write.mode("append").parquet(f"{scratch}/s")
        return [(str(r.date_key), r.revenue, r.trips) for r in run_revenue_corrections(spark, f"{scratch}/s", f"{scratch}/c", f"{scratch}/r").orderBy("date_key").collect()]

    assert deliver((1, "A", 1, "2023-04-01", 3500.9), (5, "B", 1, "2023-04-01", None), (6, None, 1, "2023-04-01", 9.0)) == [("2023-04-01", 3500, 2)]
    assert deliver((7, "A", 1, "2023-04-02", 2000.0), (4, "B", 1, "2023-04-01", 99.0)) == [("2023-04-01", 0, 1), ("2023-04-02", 2000, 1)]
    assert deliver((8, "B", None, "2023-04-01", 5.0)) == [("2023-04-02", 2000, 1)]


def test_state_is_kept_for_many_trips_at_once(spark, scratch):
    """Made-up trips: far more than there are buckets."""
    columns = [f.split(" ") for f in FEED_SCHEMA.split(", ")]
    values = {"arrival_no": F.col("id"), "transID": F.concat(F.lit("T"), "id"), "payCardID": F.col("id"), "payAmount": F.lit(2.0), "tapInTime": F.lit("2023-04-01")}
    spark.range(3 * BUCKETS).select(*[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns]).write.parquet(f"{scratch}/s")
    changes = revenue_changes(spark.readStream.schema(FEED_SCHEMA).parquet(f"{scratch}/s"))
    found = []
    query = changes.writeStream.foreachBatch(lambda batch, _: found.extend(by_day(batch).collect())).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [(r.revenue, r.trips) for r in found] == [(6 * BUCKETS, 3 * BUCKETS)]
    assert sum(s.numRowsTotal for s in query.lastProgress.stateOperators) <= BUCKETS
