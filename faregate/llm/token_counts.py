"""Token counts of whole texts under a sentencepiece model, without a shuffle.

A text's pre-tokens, which are its words with the spaces before them, encode
independently of each other, so a count is a sum of lengths. Lengths come from two tiers: a
table broadcast to all tasks, with the words that are frequent enough to be
pieces of the model's own vocabulary, and a cache in each worker process for
all others, which the model encodes when they first appear.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from faregate.llm.texts import WordCache, add_columns, once

SPACE = "▁"  # how the model writes a space
PRE_TOKEN = re.compile(" +[^ ]*")


def frequent_lengths(model: SentencePieceProcessor) -> dict[str, int]:
    """Token counts of the whole words in the vocabulary; its size bounds the table's."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE and SPACE not in p[1:]]
    return dict(zip(words, map(len, model.encode(words, num_threads=1)), strict=True)) | {"": 1}


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first space; the model puts one before the text."""
    text = " " + text.replace(SPACE, " ")
    return [p[1:] for p in PRE_TOKEN.findall(text)] if "  " in text or text[-1] == " " else text[1:].split(" ")


def token_lengths(shared, key: str, texts: list[str | None]) -> list[pa.Array]:
    def load() -> WordCache:
        proto, frequent = shared.value
        model = SentencePieceProcessor(model_proto=proto)
        return WordCache(lambda words: map(len, model.encode(words, num_threads=1)), start=frequent)

    lengths = once(key, load)
    split = [pre_tokens(t) if t else [] for t in texts]
    lengths.learn(set().union(*split))
    return [pa.array([sum(map(lengths.__getitem__, words)) for words in split], pa.int64())]


def count_tokens(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``: how many tokens the sentencepiece model makes of each whole text.

    No begin or end tokens; strings of special tokens are ordinary text. A
    missing or empty text has 0 tokens. All rows and other columns are kept;
    an existing ``n_tokens`` is replaced.
    """
    proto = Path(model_file).read_bytes()
    frequent = frequent_lengths(SentencePieceProcessor(model_proto=proto))
    shared = df.sparkSession.sparkContext.broadcast((proto, frequent))
    key = "lengths " + hashlib.sha256(proto).hexdigest()
    return add_columns(df, text, "n_tokens long", partial(token_lengths, shared, key))
