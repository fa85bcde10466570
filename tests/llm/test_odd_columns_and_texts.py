"""Helper columns that clash with a table's own, very long runs, and plain versions of small steps."""

from __future__ import annotations

import random
import resource

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from faregate.llm import boilerplate, repeats, simhash

CLASHING = ["boilerplate", "boilerplate_site", "known_site", "common_lines", "repeat_key", "repeat_text", "repeat_runs", "repeat_check", "text_hash", "Row_Hash", "text_bytes"]
CLASHING += ["near_duplicate_row", "fingerprint", "row_number", "Bits", "row", "root", "key", "site", "line"]


@pytest.mark.parametrize("operator", [boilerplate.drop_boilerplate, repeats.remove_repeats, simhash.keep_one])
def test_other_columns_keep_their_values(spark, operator):
    rows = [(i, f"menu\n{i} own words", "s") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    found = operator(docs).collect()
    assert len(found) == 9 and all(r[c] == f"{c}{r.doc_id}" for r in found for c in CLASHING)


def test_white_space_around_lines_doesnt_count(spark):
    docs = spark.createDataFrame([(f"{menu}\nown {i}", "s") for i, menu in enumerate(["menu", "menu\t", " menu", "\tmenu \r"])], "text string, source string")
    assert sorted(r.text for r in boilerplate.drop_boilerplate(docs).collect()) == [f"own {i}" for i in range(4)]


@pytest.mark.parametrize("span", [310, 1000])
def test_spans_give_the_segments_of_the_whole_text(span):
    pick = random.Random(2)
    text = "".join(pick.choices("ab", k=3000)) + "a" * 2000 + "xy" * 700 + "".join(pick.choices("abc", k=3000))
    assert list(repeats.segments(text.encode(), 400, 100, span)) == list(repeats.segments(text.encode(), 400, 100))


def test_a_run_of_ten_megabytes_takes_little_memory():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    (rows,) = repeats.text_segments(400, 100, ["a" * 10_000_000])
    assert sum(s["times"] * s["windows"] for s in rows[0].as_py()) == 10_000_000 - 399 and len(rows[0]) < 10
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 300_000  # KB


def test_segments_are_listed_without_their_texts():
    batch = pa.RecordBatch.from_pydict({"key": [1, 2], "check": [3, 4], "text": ["ab" * 300, None]})
    (listed,) = repeats.list_segments(400, [batch])
    assert listed.schema.names == ["key", "check", "segments"]
    assert [sum(s["times"] * s["windows"] for s in row) for row in listed.column(2).to_pylist()] == [201, 0]


@pytest.mark.parametrize("text", ["", "one", "One two", "a b c d a b c é", "x " * 500 + " y"])
def test_fingerprints_equal_a_plain_count_of_bits(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    plain = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == plain
