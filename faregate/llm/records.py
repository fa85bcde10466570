"""Token ids as binary record files with an offset index.

A file is a row of records, one for each document: the length of the data
(8 bytes, little endian), a masked checksum of the length (4), the ids (2 or
4 bytes each, as the vocabulary needs) and a masked checksum of the ids (4).
The index is a Parquet table with the place of every record, so that a
training job can read documents in any order. A document's place in the
whole sequence of ids is there too.

Files are named by the task attempt that wrote them, and the index lists
those of successful attempts only; a lost executor leaves at most unlisted files.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faregate.llm.byte_bpe import byte_characters
from faregate.llm.texts import SLICE_BYTES, KnownWords, col, once, slices
from faregate.operators.joins import materialize


#: Bytes of records that a task reads back.
TASK_BYTES = 32 << 20


def masked(data: bytes) -> int:
    """A CRC-32, rotated and shifted so that checksums of data that holds checksums stay telling."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; a damaged one is an error."""
    length, check = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if masked(record[:8]) != check or len(data) != length or struct.unpack("<I", record[-4:])[0] != masked(data):
        raise ValueError("damaged record")
    return data


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


#: A comma or full stop between a letter or digit and a blank is a match of its own for the tokenizer.
#: The lower case of "İ" ends with an accent, which joins the punctuation behind it.
COMMA, FULL_STOP = re.compile(r",(?= )(?<=[^\W_İ],)"), re.compile(r"\.(?= )(?<=[^\W_İ]\.)")
BYTE_CHARACTERS = byte_characters()  # as the vocabulary writes bytes


def plain_words(text: str | None) -> list[str]:
    """The words of a text, apart from the comma or full stop behind them; those of a Latin-1 text in lower case, so that fewer differ.

    Elsewhere lower case waits for the tokenizer, which first composes letters and accents.
    """
    text = text or ""
    try:
        text.encode("latin-1")
        text = text.lower()
    except UnicodeEncodeError:
        pass
    return FULL_STOP.sub(" .", COMMA.sub(" ,", text.replace("\n", " "))).split(" ")


class WordEncoder:
    """Raw ids of words, for a tokenizer that ignores case and white space and works on the bytes of each run of letters."""

    def __init__(self, written: str, kind: str):
        self.tokenizer = Tokenizer.from_str(written)
        self.merge, self.letter = self.tokenizer.model.tokenize, {"<u2": "H", "<u4": "I"}[kind]
        self.known = KnownWords(self.encode, most=800_000)

    def encode(self, word: str) -> bytes:
        """A Latin word goes to the merges directly, apart from the punctuation behind it; others take all of the tokenizer's steps."""
        bare = word if word.isalpha() else word.rstrip(punctuation)
        core = bare.lower()
        if not core.isalpha() or not core.isascii() and max(core) >= "\u0250":
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif bare != word:
            return self.known[core] + self.known[word[len(bare) :]]
        else:
            ids = [t.id for t in self.merge(core if core.isascii() else core.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        return struct.pack(f"<{len(ids)}{self.letter}", *ids)


def write_files(shared, key: str, folder: str, end: bytes, kind: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one file for the task; gives an index row for each record."""
    # words at blanks and line ends encode independently: the vocabulary has no token with white space
    known = once(key, lambda: WordEncoder(shared.value, kind).known)
    task = TaskContext.get()
    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.records"
    store, path = open_store(f"{folder}/{name}")
    offset = start = 0
    with store.open_output_stream(path) as out:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                rows = []
                for text in part.column(1).to_pylist():
                    data = b"".join(map(known.__getitem__, plain_words(text))) + end
                    record = frame(data)
                    out.write(record)
                    n = len(data) // len(end)
                    rows.append((task.partitionId(), name, offset, len(record), start, n))
                    offset, start = offset + len(record), start + n
                columns = [pa.array(c, pa.string() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "part", "file", "offset", "size", "start", "n_tokens"])


def write_tokens(df: DataFrame, tokenizer_file: str, folder: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of each whole text, then ``end_id``, into record files in ``folder``; returns the index.

    Documents follow each other by ``id``, rows with the same id by a hash of
    their text, rows without an id first. A missing or empty text gives the
    end id alone. The index has ``id``, ``file``, ``offset`` and ``size`` in
    bytes, ``start`` (ids of all documents before) and ``n_tokens``; it is
    stored in ``folder/index``. ``folder`` has to be new or empty, and
    reachable from all executors.
    """
    written = Path(tokenizer_file).read_text(encoding="utf-8")
    kind = "<u2" if Tokenizer.from_str(written).get_vocab_size() <= 1 << 16 else "<u4"
    shared = df.sparkSession.sparkContext.broadcast(written)
    store, path = open_store(folder)
    store.create_dir(path)
    rows = df.select(col(id).alias("id"), col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    key = f"records {kind} {hashlib.sha256(written.encode()).hexdigest()}"
    kind_of_id = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind_of_id}, part long, file string, offset long, size long, start long, n_tokens long"
    files = ordered.mapInArrow(partial(write_files, shared, key, folder, np.array([end_id], kind).tobytes(), kind), schema)
    files.write.parquet(f"{folder}/parts")
    index = df.sparkSession.read.parquet(f"{folder}/parts")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row for each file
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = materialize(totals.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    index = index.join(totals, "part").select("id", "file", "offset", "size", (F.col("start") + F.col("before")).alias("start"), "n_tokens")
    index.withColumn("id_bytes", F.lit(int(kind[-1]))).write.parquet(f"{folder}/index")
    return df.sparkSession.read.parquet(f"{folder}/index")


def read_records(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = open_store(folder)
    name, file = None, None
    for batch in batches:
        for part in batch_parts(batch):
            data = []
            columns = (part.column(c).to_pylist() for c in ("file", "offset", "size", "id_bytes"))
            for wanted, offset, size, width in zip(*columns, strict=True):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{root}/{wanted}")
                raw = np.frombuffer(unframe(file.read_at(size, offset)), f"<u{width}")
                data.append(raw.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], names=[*part.schema.names, "ids"])


def batch_parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def read_tokens(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The rows of an index, all or any selection, with ``ids``: the ids as 4-byte little-endian numbers.

    Tasks read about ``task_bytes`` of records each, in the order of the files.
    """
    total = index.agg(F.sum("size")).first()[0] or 0
    spread = index.repartitionByRange(total // task_bytes + 1, "file", "offset").sortWithinPartitions("file", "offset")
    return spread.mapInArrow(partial(read_records, folder), f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in index.schema.fields)}, ids binary")
