"""A training corpus from raw documents, in five stages.

Every stage takes (spark, docs, folder) and gives a table with the columns of
``documents``; the last adds the token ids. ``run`` writes each stage's result
under the checkpoint folder and passes what it reads back to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import boilerplate, byte_bpe, decontamination, jobs, language, simhash
from faregate.operators.joins import materialize

#: A text that is less like every known language than this is in none of them. Sentences in other
#: languages with Latin letters score up to 0.36 and random letters 0.26, documents in a known one 0.41 or more.
LEAST_LIKENESS = 0.38


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language of the text, and drop texts in no known one."""
    found = language.identify(docs, language.learn_profiles(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LIKENESS)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take boilerplate lines of a source out of its texts."""
    return boilerplate.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = decontamination.find_benchmark(docs, jobs.table(spark, folder, "benchmark"))
    return found.where(~jobs.is_contaminated()).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``; ``text`` is what they decode to."""
    ranks = jobs.vocabulary("byte_bpe_50k.tiktoken", None)
    encoded = byte_bpe.encode(docs.withColumn("text", F.coalesce("text", F.lit(""))), ranks, offsets=False)
    encoded = materialize(encoded.drop("text"))  # so that encoders and decoders don't take memory side by side
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.withColumn("text", F.decode("decoded", "UTF-8")).select(*docs.columns, "token_ids")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_site_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
