"""Removing byte strings that an earlier document holds too, by means of suffix arrays.

The array is built by prefix doubling: suffixes are sorted by their first
bytes, and the ranks that they get serve as keys for twice as many bytes.
Strings of a fixed width need no more than the order by that many bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chatterlens.llm.repeats import Units, without_repeats

WIDTH = 50
#: Bytes that the first sort takes at once; more would not fit a number.
_FIRST = 7


def sorted_suffixes(text: bytes, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in ascending order, and the rank of the suffix at each start.

    With ``depth``, only that many bytes of each suffix count, and suffixes
    that agree in them share a rank.
    """
    n = len(text)
    codes = np.concatenate([np.frombuffer(text, np.uint8).astype(np.int64) + 1, np.zeros(_FIRST, np.int64)])
    size = min(_FIRST, depth or _FIRST)
    keys = np.zeros(n, np.int64)
    for i in range(size):
        keys = keys * 257 + codes[i : n + i]
    while True:
        ordered = np.argsort(keys)
        keys = keys[ordered]
        ranks = np.empty(n, np.int64)
        ranks[ordered] = np.cumsum(np.diff(keys, prepend=-1) != 0)
        if size == depth or not n or ranks[ordered[-1]] == n:
            return ordered, ranks
        more = min(size, depth - size) if depth else size
        keys = ranks * (n + 1)
        keys[: max(n - more, 0)] += ranks[more:]  # a suffix that ends before comes first
        size += more


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes in ascending order."""
    return sorted_suffixes(text)[0].tolist()


def equal_windows(pieces: list[bytes], counts: list[int], width: int = WIDTH) -> list[np.ndarray]:
    """Classes of equal windows: suffixes that share a place in the order by their first ``width`` bytes."""
    _, ranks = sorted_suffixes(b"".join(pieces), width)
    starts = np.cumsum([0, *map(len, pieces)])
    return [ranks[s : s + c] for s, c in zip(starts, counts)]


#: A fixed number for every byte, from which window hashes are made.
_BYTE_HASHES = np.array([pow(0xD6E8FEB86659FD93, b + 1, 1 << 64) ^ (b << 40) for b in range(256)], np.uint64)

BYTES = Units(
    split=lambda text: text,
    hashes=lambda text: _BYTE_HASHES[np.frombuffer(text, np.uint8)],
    join=lambda part: part,
    width=WIDTH,
    anchor=24,
)


def remaining_bytes(text: bytes, gone: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs, and the text that is left."""
    if not gone.any():
        return len(text), 0, 0, text
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text without the bytes that repeat an earlier document.

    A byte goes if a string of 50 bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the texts as given. A
    null text counts as empty. Rows that repeat an id do not cover each
    other; rows without an id cover nothing and lose nothing. An empty table
    gives an empty one.
    """
    schema = "n_bytes long, n_removed long, n_spans long, kept binary"
    return without_repeats(docs, BYTES, equal_windows, remaining_bytes, schema)
