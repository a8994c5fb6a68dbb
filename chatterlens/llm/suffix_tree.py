"""Removing passages that an earlier document holds too, by means of suffix trees.

The tree of all suffixes is cut into parts: only the suffixes around a stretch
that several documents share are kept, and each such stretch goes to one task,
or, where it has too many suffixes, each of their prefixes. There the subtree is grown level by level. A branch with a
single suffix is a leaf and stops; a branch that reaches the depth of a whole
passage is a deep internal node, and its suffixes are the repeats.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from chatterlens.llm.repeats import Units, without_repeats

WIDTH = 50
#: Words on the first edges of a subtree; edges further down are longer.
FIRST_EDGE = 5


def deep_nodes(pieces: list[list[bytes]], counts: list[int], width: int = WIDTH) -> list[np.ndarray]:
    """For each suffix, the node at depth ``width`` that it passes; suffixes alone on their branch get one of their own."""
    found = [np.zeros(c, np.int64) for c in counts]
    todo = [([(p, s) for p, c in enumerate(counts) for s in range(c)], 0, FIRST_EDGE)]
    node = 0
    while todo:
        branch, depth, edge = todo.pop()
        if len(branch) == 1 or depth == width:
            for p, s in branch:
                found[p][s] = node
            node += 1
            continue
        below = min(depth + edge, width)
        children: dict[tuple, list] = {}
        for p, s in branch:
            children.setdefault(tuple(pieces[p][s + depth : s + below]), []).append((p, s))
        todo += zip(children.values(), repeat(below), repeat(3 * edge))
    return found


WORDS = Units(
    split=bytes.split,  # at ASCII white space
    hashes=lambda words: np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)),
    join=b" ".join,
    width=WIDTH,
    anchor=25,
)


def remaining_words(text: bytes, gone: np.ndarray) -> tuple[int, int, bytes]:
    """Words, removed words, and the words that are left, joined by single spaces."""
    words = text.split()
    if not gone.any():
        return len(words), 0, b" ".join(words)
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words that repeat an earlier document.

    A word goes if 50 consecutive words that cover it also stand in a
    document with a smaller id. Passages are judged on the texts as given. A
    null text has no words. Rows that repeat an id do not cover each other;
    rows without an id cover nothing and lose nothing. An empty table gives
    an empty one.
    """
    return without_repeats(docs, WORDS, deep_nodes, remaining_words, "n_words long, n_removed long, kept binary")
