"""The landed-file load against a plain Python implementation of the same rules.

The Python version tokenizes each line character by character and parses
values with the standard library; it shares no code with the Spark job.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from faregate.plans import jobs
from faregate.plans.transit import RAW_SCHEMA

from conftest import rows_of

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def tokenize(line: str) -> list[str] | None:
    """RFC 4180 fields of a line, or None if it is not well-formed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            value = "".join(buf)
            fields.append(value if value else None)
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def parse(text: str | None, kind: str):
    """(ok, value) for one field."""
    if text is None:
        return True, None
    if kind == "string":
        return True, text
    if kind in INT_RANGE:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        v = int(text)
        lo, hi = INT_RANGE[kind]
        return (lo <= v <= hi), v
    if kind == "double":
        if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text):
            return False, None
        return True, float(text)
    if kind == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    raise ValueError(kind)


def brute_force(lines) -> tuple[list[tuple], list[tuple]]:
    files: dict[str, list] = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    loaded, quarantined = [], []
    cols = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields]
    for name, body in files.items():
        body.sort()
        texts = {no: (line[:-1] if line.endswith("\r") else line) for no, line in body}
        header = texts.get(1)
        names = header.lstrip("﻿").split(",") if header is not None else []
        if header is not None and header.startswith("﻿"):
            header = header[1:]
        lowered = [n.lower() for n in names]
        positions = [lowered.index(c.lower()) if c.lower() in lowered else -1 for c, _ in cols]
        if header is None or min(positions) < 0:
            quarantined += [(name, no, line, "file_rejected") for no, line in body]
            continue
        for no, line in body:
            text = texts[no]
            if no == 1 or text == "" or text == header:
                continue
            fields = tokenize(text)
            if fields is None or len(fields) != len(names):
                quarantined.append((name, no, line, "field_count"))
                continue
            parsed = [parse(fields[p], kind) for p, (_, kind) in zip(positions, cols)]
            if all(ok for ok, _ in parsed):
                loaded.append(tuple(v for _, v in parsed))
            else:
                quarantined.append((name, no, line, "bad_value"))
    return loaded, quarantined


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_load_matches_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    lines = spark.read.parquet(f"{path}/tap_lines.parquet").collect()
    loaded, quarantined = brute_force(lines)
    bronze = jobs.ingest_landed_files(spark, path)
    assert rows_of(bronze.collect()) == rows_of(loaded)
    assert rows_of(jobs.quarantine_lines(spark, path).collect()) == rows_of(quarantined)
    assert len(loaded) > 0 and len(quarantined) > 0
