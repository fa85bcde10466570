"""The quality model on made-up texts, its tables against plain sums, and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from faregate.llm import jobs, quality_model
from faregate.llm.labelled import sample_labelled

ODD = [None, "", " \n ", "a", "x" * 30_000, "Ünï 日本 👍🏽", "same", "same"]


def test_learns_an_interaction():
    """Labels that no single measure explains: good if exactly one of two is high."""
    pick = np.random.default_rng(1)
    measures = pick.random((3000, len(quality_model.MEASURES)))
    labels = ((measures[:, 2] > 0.5) != (measures[:, 7] > 0.5)).astype(float)
    model = quality_model.fit(measures[:2000], labels[:2000])
    assert {2, 7} == set(model.pairs[0])
    right = (model.logits(measures[2000:]) > 0) == labels[2000:]
    assert right.mean() > 0.95
    bins = model.bins(measures[:1])[:, 0]
    cell = lambda i: bins[i] * quality_model.PAIR_BINS // quality_model.BINS
    plain = model.bias + sum(t[b] for t, b in zip(model.tables, bins)) + sum(g[cell(i), cell(j)] for (i, j), g in zip(model.pairs, model.grids))
    assert np.isclose(model.logits(measures[:1])[0], plain)


def test_every_part_of_a_long_text_counts():
    """Two texts that begin alike; one goes on with new words, the other repeats a few."""
    start = [f"word{i:04}" for i in range(600)]
    at = quality_model.MEASURES.index("distinct_words")
    share = lambda rest: quality_model.measure(" ".join(start + rest))[at]
    assert share([]) == share([f"more{i:04}" for i in range(900)]) == 1
    assert share(["same", "again"] * 450) < 0.5
    assert 0.9 < share(["same"] * 90) < 1  # the end of the text, shorter than a window


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumns({"Quality": F.lit("x"), "label": F.lit("x")})
    none = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id long, quality int")
    rows = quality_model.score(docs, quality_model.train(docs, none)).collect()
    assert sorted(str(r.text) for r in rows) == sorted(map(str, ODD)) and {r.quality for r in rows} == {0.5}
    assert quality_model.score(docs.limit(0), quality_model.train(docs.limit(0), none)).collect() == []


def test_samples_are_bounded_and_keep_rare_labels(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 300 == 0).cast("int").alias("toxic"))
    counts = {r.label: r["count"] for r in sample_labelled(docs, labels, "toxic", 1000).groupBy("label").count().collect()}
    assert counts[1] == 30 and 850 < counts[0] < 1090


def test_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = jobs.quality_scores(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    assert len(found) > 50 and np.mean([r.predicted == r.quality for r in found]) > 0.95
