"""Byte-level BPE: texts to token ids with character offsets, and back to bytes.

The vocabulary comes from a file of merge ranks (a base64 token and its rank
per line). The tokenizers library works on characters, so each byte is
written as a printable character; decoding reverses that table. A character
of several bytes can be split over tokens: all its tokens then have the
character's offsets, and decoding joins the bytes of a whole text before
anything reads them as characters.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from faregate.llm.texts import KnownWords, add_columns, col, int_lists, once

#: Texts are split into matches of this pattern, which are encoded separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Between two words a single space begins a match of the pattern, and a single line end is one.
WORD_START = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Letters with a space before them are one match, punctuation behind them is another.
PLAIN = re.compile(r"(\n?)( ?)([^\W\d_]+)([!-/:-@\[-`{-~]*)")

#: Token ids that are decoded in one go; each takes about a hundred bytes of memory meanwhile.
DECODED_AT_ONCE = 1 << 17


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: its own, or else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that earlier merges leave of a token."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)) if parts[i] + parts[i + 1] != token else len(ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges by the given ranks."""
    letter = byte_characters()
    written = lambda token: "".join(letter[b] for b in token)
    merges = [tuple(map(written, last_merge(t, ranks))) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
    tokenizer = Tokenizer(BPE(vocab={written(t): r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = Sequence([Split(Regex(SPLIT_PATTERN), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class IdEncoder:
    """Raw ids of words alone, as 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merge, self.letters = tokenizer, tokenizer.model.tokenize, byte_characters()
        vocabulary = tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes of each token
        self.size[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known = KnownWords(self.encode, most=250_000)

    def encode(self, word: str) -> bytes:
        """A Latin word with a space before it goes to the merges directly, apart from what is around it."""
        m = PLAIN.fullmatch(word)
        if m and m[2] and m[3].isalpha() and max(m[3]) < "\u0250":
            if m[1] or m[4]:
                return self.known[m[1]] + self.known[m[2] + m[3]] + self.known[m[4]]
            ids = [t.id for t in self.merge(word.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}i", *ids)


def token_offsets(text: str, sizes: np.ndarray) -> tuple[bytes, bytes]:
    """The first characters of a text's tokens and those behind their last, from the tokens' bytes."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    if text.isascii():
        return starts.astype(np.int32).tobytes(), ends.astype(np.int32).tobytes()
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum(raw & 0xC0 != 0x80, dtype=np.int32) - 1  # of each byte
    return character[starts].tobytes(), (character[ends - 1] + 1).astype(np.int32).tobytes()


def encode_texts(shared, key: str, offsets: bool, texts: list[str | None]) -> list[pa.Array]:
    def load() -> tuple[KnownWords, np.ndarray]:
        encoder = IdEncoder(Tokenizer.from_str(shared.value))
        return encoder.known, encoder.size

    known, size = once(key, load)
    found = [b"".join(map(known.__getitem__, WORD_START.split(text or ""))) for text in texts]
    columns = [int_lists(found, pa.int32())]
    if offsets:
        both = [token_offsets(text or "", size[np.frombuffer(ids, np.int32)]) for text, ids in zip(texts, found, strict=True)]
        columns += [int_lists([b[i] for b in both], pa.int32()) for i in (0, 1)]
    return columns


def encode(df: DataFrame, rank_file: str, text: str = "text", offsets: bool = True) -> DataFrame:
    """``df`` with ``token_ids`` and, if asked for, ``token_starts`` and ``token_ends``.

    The last two are character offsets in the text. Strings of special tokens
    are ordinary text. A missing or empty text gives empty lists. All rows
    and other columns are kept; existing columns of these names are replaced.
    """
    written = build_tokenizer(read_ranks(rank_file)).to_str()
    shared = df.sparkSession.sparkContext.broadcast(written)
    outputs = "token_ids array<int>" + ", token_starts array<int>, token_ends array<int>" * offsets
    return add_columns(df, text, outputs, partial(encode_texts, shared, f"byte bpe {hash(written)}", offsets), 1 << 20)


def decode_ids(shared, rows: pa.ListArray) -> list[pa.Array]:
    """The bytes of each row's tokens, copied from the joined bytes of the vocabulary."""
    joined, start, size = shared.value
    ids = rows.flatten().to_numpy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < len(size):
        raise ValueError("a token id is not in the vocabulary")
    sizes = size[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = joined[np.arange(ends[-1]) + np.repeat(start[ids] - ends[:-1], sizes)]
    tokens = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    found = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends[tokens].astype(np.int32)), pa.py_buffer(data)])
    return [pc.if_else(rows.is_valid(), found, pa.scalar(None, pa.binary()))]


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``: the bytes that the token ids stand for.

    A missing list gives a missing value, an empty one no bytes; an id that
    the vocabulary lacks is an error. An existing ``decoded`` is replaced.
    """
    byte_of = {c: b for b, c in byte_characters().items()}
    vocabulary = build_tokenizer(read_ranks(rank_file)).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in token)
    size = np.array([len(t) for t in tokens])
    shared = df.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size))
    return add_columns(df.withColumn(ids, col(ids).cast("array<int>")), ids, "decoded binary", partial(decode_ids, shared), DECODED_AT_ONCE, arrow=True)
