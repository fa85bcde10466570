"""Corpus jobs over a folder with ``documents``, ``benchmark`` and ``labels``.

Each takes (spark, folder) and returns one row for each document. Tokenizer
files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import boilerplate, byte_bpe, decontamination, language, quality, quality_model, records, repeats, search, simhash, token_counts, toxicity
from faregate.operators.joins import checkpoint_folder

TOKEN_LIMIT = 4096  # a training sequence


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def id_hash(id: str = "doc_id") -> Column:
    """A fixed number for each document, to set some apart for tests."""
    return F.crc32(F.col(id).cast("string").cast("binary"))


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats everywhere."""
    found = boilerplate.drop_boilerplate(table(spark, folder, "documents"))
    return found.select("doc_id", "source", "lines_removed", "text")


def token_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and sentencepiece tokens of each document, and whether it exceeds a training sequence."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model", tokenizers))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids, of their character offsets and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    digest = lambda numbers: F.sha2(F.array_join(F.col(numbers).cast("array<string>"), " "), 256)
    digests = encoded.select("doc_id", "token_ids", digest("token_starts").alias("starts_sha256"), digest("token_ends").alias("ends_sha256"))
    decoded = byte_bpe.decode(digests, ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "starts_sha256", "ends_sha256"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = id_hash() % 5 == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(docs, quality.plan_cascade(docs)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the 400-byte strings that occur elsewhere too."""
    found = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    left = F.coalesce("kept", F.lit(b""))
    return found.select("doc_id", size.alias("n_bytes"), (size - F.length(left)).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2(left, 256).alias("kept_sha256"))


def is_contaminated() -> Column:
    """At least a twentieth of a document's words are in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated")
    )


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None, output: str | None = None) -> DataFrame:
    """Write all documents as files of token ids, by default under the checkpoint folder, and read them back."""
    docs = table(spark, folder, "documents")
    output = output or f"{checkpoint_folder(docs)}/token-records-{uuid.uuid4().hex}"
    index = records.write_tokens(docs, vocabulary("word_bpe_49k.json", tokenizers), output, end_id=1)
    return records.read_tokens(index, output).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, by a classifier from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_hash() % 4 == 2
    found = toxicity.score(docs, toxicity.train(docs, table(spark, folder, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by a model from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_hash() % 4 == 2
    found = quality_model.score(docs, quality_model.train(docs, table(spark, folder, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates that it is in."""
    prints = simhash.add_fingerprint(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.near_duplicates(prints).select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to review what the corpus says about it."""
    return search.rank(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
