"""Joins against lookup tables whose size is checked before they are broadcast.

A lookup derived from the data (donor values, a station list) is usually
small, but nothing guarantees it. ``bounded_lookup`` writes it to the
session's checkpoint folder and reads it back: the copy's statistics are its
real file size, so Spark's planner broadcasts it only when it is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge
join (with AQE's skew handling). Callers may pass ``small=True`` only for a
side with a proven bound (such as a top-k result).
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpoint_folder(df: DataFrame) -> str | None:
    """The shared folder the session uses for checkpoints, if it names one."""
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    return spark.conf.get("spark.checkpoint.dir", None)


_scopes = threading.local()


@contextmanager
def intermediate_copies(spark) -> Iterator[list[str]]:
    """Remove, on exit, the copies that ``materialize`` wrote inside the block.

    For jobs whose results do not read those copies afterwards (written
    tables, or small results already on the driver). Only folders this
    process created in the block are deleted.
    """
    made: list[str] = []
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append(made)
    try:
        yield made
    finally:
        stack.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint and survives the loss
    of executors, unlike a cache or a local checkpoint. It computes ``df``
    once (an RDD checkpoint of an unpersisted plan computes it twice), stores
    it compressed and columnar, and the copy carries file-size statistics, so
    Spark's own broadcast decisions see its real size. The folder comes from
    the session (``spark.checkpoint.dir``); on a cluster it is shared storage.
    """
    root = checkpoint_folder(df)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "in the session configuration"
        )
    path = f"{root.rstrip('/')}/faregate-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # known, so no job has to look for it


def bounded_lookup(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a lookup so that the planner sizes it from its files.

    Returns the copy and ``False`` (no broadcast hint): the broadcast decision
    is Spark's, made against the copy's measured size and
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return materialize(df), False


def lookup_side(df: DataFrame, small: bool | None) -> DataFrame:
    """Hint a broadcast only for a side proven small; otherwise the planner decides."""
    return F.broadcast(df) if small else df
