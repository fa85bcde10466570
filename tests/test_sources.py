"""Readers and writers: CSV with header checks, table overwrites, views, scratch cleanup."""

from __future__ import annotations

import os

import pytest

from faregate.operators.joins import intermediate_copies, materialize


def write(path: str, text: str) -> str:
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_intermediate_copies_are_removed_on_exit(spark):
    with intermediate_copies(spark) as made:
        copy = materialize(spark.range(5))
        assert copy.count() == 5
        paths = list(made)
    assert len(paths) == 1
    assert not os.path.exists(paths[0].replace("file:", ""))
