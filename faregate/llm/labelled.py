"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import col


def sample_labelled(df: DataFrame, labels: DataFrame, label: str, rows: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``text`` and ``label`` (a whole number) of about ``rows`` labelled rows of ``df``.

    Rows are drawn from ``labels`` alone, by a hash of their id and up to half of
    them for each of the two most frequent values, so that a rare one is well
    represented. Only these few ids go to the texts; no text is shuffled. Rows
    without an id, a text or a label are left out.
    """
    known = labels.select(col(id).alias("label_id"), col(label).cast("int").alias("label")).dropna()
    totals = {r.label: r["count"] for r in known.groupBy("label").count().orderBy(F.desc("count")).limit(2).collect()}
    share = F.lit(False)
    for value, total in totals.items():
        within = F.pmod(F.xxhash64("label_id"), F.lit(total)) < max(rows // 2, rows - sum(totals.values()) + total)
        share = share | ((F.col("label") == value) & within)
    texts = df.select(col(id).alias("text_id"), col(text).cast("string").alias("text")).where("text IS NOT NULL")
    return texts.join(F.broadcast(known.where(share)), F.col("text_id") == F.col("label_id")).select("text", "label")
