"""Suffix arrays of number sequences, with numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and each suffix's place in it.

    ``symbols`` are below ``2 ** bits - 1``; a suffix comes before those it begins.
    The order is first made by as many symbols as fit one number. Then the
    places of the suffixes behind double the compared length, for those that are still tied.
    """
    n = len(symbols)
    packed = 63 // bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(packed, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(packed):
        key = key << bits | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    slots, length = np.arange(n), packed
    place = np.empty(n, np.int64)
    while True:
        first = np.append(True, key[1:] != key[:-1])[: len(slots)]
        place[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        tied = ~(first & np.append(first[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order, place
        suffix = order[slots]
        behind = suffix + length
        after = np.where(behind < n, place[np.minimum(behind, n - 1)] + 1, 0)
        key = place[suffix] * (n + 1) + after
        again = np.argsort(key, kind="stable")
        order[slots], key = suffix[again], key[again]
        length *= 2
