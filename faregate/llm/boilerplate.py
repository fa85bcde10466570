"""Removal of lines that a site repeats on many of its pages.

For each site the pages that contain a line are divided by all its pages; a
line above the given ratio is boilerplate. Everything is built from DataFrame
functions. Only hashes of lines are shuffled for counting, already summed
within each task, so a very common line or a very large site is no hot spot.

A site has few boilerplate lines: with a ratio ``r``, at most ``1 / r`` times
as many as its average page has lines. So they fit one row for each site,
which the texts are joined with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import col, others, unused
from faregate.operators.joins import materialize


OTHER_SPACE = "\t\r\x0b\x0c"


def by_key(text: Column, work: Callable[[Column, Callable[[Column], Column]], Column]) -> Column:
    """``work`` on the lines of a text, given how to take a line's key.

    The key is a hash of the line without the white space around it, NULL if nothing is
    left. Most texts have only blanks for white space, which are much faster to trim.
    """
    def key(bare: Column) -> Column:
        return F.when(bare != "", F.xxhash64(bare))

    lines, spaced = F.split(text, "\n"), reduce(or_, (F.contains(text, F.lit(c)) for c in OTHER_SPACE))
    return F.when(spaced, work(lines, lambda line: key(F.btrim(line, F.lit(" " + OTHER_SPACE))))).otherwise(work(lines, lambda line: key(F.trim(line))))


def site_boilerplate(df: DataFrame, text: str, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """For each ``boilerplate_site`` with any, the keys of its boilerplate lines."""
    keys = by_key(col(text), F.transform)
    each_once = F.array_distinct(F.concat(F.coalesce(keys, F.array()), F.array(F.lit(None).cast("long"))))  # NULL counts the page itself
    pages = df.select(col(site).alias("site"), F.explode(each_once).alias("line"))
    counts = materialize(pages.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages))
    totals = counts.where("line IS NULL").select(F.col("site").alias("whole"), F.col("pages").alias("total"))
    lines = counts.where("line IS NOT NULL").join(totals, F.col("site").eqNullSafe(F.col("whole")))
    common = lines.where(F.col("pages") > max_ratio * F.col("total"))
    return materialize(common.groupBy(F.col("site").alias("boilerplate_site")).agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(df: DataFrame, text: str = "text", site: str = "source", max_ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """``df`` with boilerplate lines taken out of ``text``, and their number in ``lines_removed``.

    A line goes if it is on over ``max_ratio`` of its site's pages, and on
    ``min_pages`` at least: two pages of a small site can share a line by chance. Each
    row is a page, repeated rows too; a line counts once for each page. Blank
    lines stay. Rows without a site form one site. A missing text stays
    missing. No row is dropped; an existing ``lines_removed`` is replaced.
    """
    kept = others(df, "lines_removed")
    found = site_boilerplate(df, text, site, max_ratio, min_pages)
    known, common = unused(df, "known_site"), unused(df, "common_lines")
    found = found.select(F.col("boilerplate_site").alias(known), F.col("boilerplate").alias(common))
    pages = df.select(*map(col, kept)).join(found, col(site).eqNullSafe(F.col(known)), "left")
    lines = F.split(col(text), "\n")
    stays = by_key(col(text), lambda lines, key: F.filter(lines, lambda line: ~F.coalesce(F.array_contains(common, key(line)), F.lit(False))))
    pages = pages.withColumn(common, F.when(F.col(common).isNotNull(), F.struct(F.array_join(stays, "\n").alias("text"), (F.size(lines) - F.size(stays)).alias("removed"))))
    cleaned = F.when(F.col(common).isNull(), col(text)).otherwise(F.col(common)["text"]).alias(text)
    return pages.select(*[cleaned if c == text else col(c) for c in kept], F.coalesce(F.col(common)["removed"], F.lit(0)).alias("lines_removed"))
