"""Incremental jobs: results equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from faregate.plans import jobs
from faregate.plans.transit import RAW_COLUMNS, RAW_SCHEMA
from faregate.streaming.revenue import ROCKSDB_STATE_STORE, STATE_STORE_SETTING, daily_revenue_updates, run_daily_revenue, state_store

from conftest import rows_of


def write_chunks(spark, data_dir: str, target: str, chunks: int) -> None:
    taps = spark.read.parquet(f"{data_dir}/sf0.001/taps.parquet")
    taps.withColumn("__n", F.monotonically_increasing_id()).repartitionByRange(chunks, "__n").drop(
        "__n"
    ).write.parquet(target)


def test_stream_revenue_resumes_without_double_counting(spark, data_dir, scratch):
    staged = f"{scratch}/staged"
    write_chunks(spark, data_dir, staged, 4)
    files = sorted(p for p in __import__("os").listdir(staged) if p.endswith(".parquet"))
    source = f"{scratch}/source"
    __import__("os").makedirs(source)
    for name in files[:2]:
        shutil.copy(f"{staged}/{name}", f"{source}/{name}")
    first = run_daily_revenue(spark, source, f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1)
    first_trips = sum(r.trips for r in first.collect())
    for name in files[2:]:
        shutil.copy(f"{staged}/{name}", f"{source}/{name}")
    final = run_daily_revenue(spark, source, f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1)
    again = run_daily_revenue(spark, source, f"{scratch}/ckpt", f"{scratch}/out")
    batch = daily_revenue_updates(spark.read.parquet(f"{data_dir}/sf0.001/taps.parquet"))
    assert 0 < first_trips < sum(r.trips for r in final.collect())
    assert rows_of(final.collect()) == rows_of(batch.collect()) == rows_of(again.collect())


def test_batches_add_only_their_changes_to_the_checkpoint(spark, scratch):
    values = {"transID": F.col("id").cast("string"), "payCardID": F.col("id") % 7, "tapInTime": F.timestamp_seconds(F.col("id") * 7200), "payAmount": F.lit(3.0)}
    taps = spark.range(60).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA)).coalesce(1)
    source, checkpoint = f"{scratch}/source", f"{scratch}/ckpt"
    taps.where("transID < 20").write.parquet(source)
    with state_store(spark, ROCKSDB_STATE_STORE):
        spark.conf.unset("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled")
        run_daily_revenue(spark, source, checkpoint, f"{scratch}/out", state_provider=None)  # begun with whole copies
    taps.where("transID < 40").write.mode("append").parquet(source)
    run_daily_revenue(spark, source, checkpoint, f"{scratch}/out")
    taps.write.mode("append").parquet(source)
    result = run_daily_revenue(spark, source, checkpoint, f"{scratch}/out")
    assert rows_of(result.collect()) == rows_of(daily_revenue_updates(taps).collect())
    assert {p.stem for p in Path(checkpoint).glob("state/*/*/*.zip")} == {"1"}
    assert spark.conf.get(STATE_STORE_SETTING, None) != ROCKSDB_STATE_STORE


def land(spark, data_dir: str, landing: str) -> list[str]:
    """Write each landed file of the lines table as a real file; return their paths."""
    lines = spark.read.parquet(f"{data_dir}/sf0.001/tap_lines.parquet").orderBy("file_name", "line_no").collect()
    files: dict[str, list[str]] = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r.line)
    paths = []
    for i, (name, body) in enumerate(sorted(files.items())):
        path = f"{landing}/export_{i:03d}.csv"
        with open(path, "w", newline="", encoding="utf-8") as f:
            f.write("\n".join(body) + "\n")
        paths.append(path)
    return paths
