"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut between words into prefix, middle and suffix, and put together
again with the middle last. The cuts are found without splitting the text:
its UTF-8 bytes are read eight at a time as 64-bit numbers, arithmetic on
these marks every byte that ends a word, and the counts of marks per number
lead straight to the one that holds the wanted word end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts rearranged, in percent, and of these the ones that start with the suffix.
INFILL_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80


def every_byte(value: int) -> np.uint64:
    """A 64-bit number with the same value in each of its bytes."""
    return np.uint64(value * 0x0101010101010101)


HIGH, LOW = every_byte(0x80), every_byte(0x7F)


def white_space(numbers: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is ASCII white space; no sum carries into the next byte."""
    low = numbers & LOW
    no_space = (low ^ every_byte(0x20)) + LOW
    from_tab = low + every_byte(0x80 - 0x09)
    past_return = low + every_byte(0x80 - 0x0E)
    return (~no_space | (from_tab & ~past_return)) & ~numbers & HIGH


def word_ends(text: bytes) -> np.ndarray:
    """The text as 64-bit numbers, with the high bit of each byte that ends a word and nothing else set.

    White space before a word belongs to it; white space at the end of the
    text counts as a word of its own.
    """
    spaces = white_space(np.frombuffer(text + b" " * (8 - len(text) % 8), "<u8"))
    after = spaces >> np.uint64(8)  # whether the next byte is white space
    after[:-1] |= spaces[1:] << np.uint64(56)
    after[-1] |= np.uint64(1 << 63)
    ends = ~spaces & after & HIGH
    if text:
        last = len(text) - 1
        ends[last // 8] |= np.uint64(0x80 << 8 * (last % 8))
    return ends


def place_of(ends: np.ndarray, so_far: np.ndarray, count: int) -> int:
    """The number of bytes that the first ``count`` words take."""
    if not count:
        return 0
    at = int(np.searchsorted(so_far, count))
    marks = int(ends[at])
    for _ in range(count - 1 - (int(so_far[at - 1]) if at else 0)):
        marks &= marks - 1  # drop the lowest mark
    return 8 * at + (marks & -marks).bit_length() // 8


def code_points(text: bytes) -> int:
    return len(text) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))


def rearranged(text: bytes, name: str, seed: int, percent: int, suffix_first: int) -> tuple:
    """(words, form, prefix characters, middle characters, output) of one text.

    A hash of the seed and the name draws the two cuts and the form.
    """
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    first, second, infill, order = (int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))
    ends = word_ends(text)
    so_far = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(so_far[-1])
    marks = p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not text or infill % 100 >= percent or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    start, end = (place_of(ends, so_far, k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        form, output = "spm", b"".join([s, suffix, p, prefix, m, middle])
    else:
        form, output = "psm", b"".join([p, prefix, s, suffix, m, middle])
    return n, form, code_points(prefix), code_points(middle), output


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = INFILL_PERCENT,
    suffix_first: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): every text, rearranged or plain.

    ``n`` counts words with the white space before them. ``form`` is ``spm``
    (suffix, prefix, middle), ``psm`` (prefix, suffix, middle) or ``plain``:
    the text as it is. Empty texts and texts that hold a marker stay plain.

    The draw depends on the seed and the id alone, so repeated rows come out
    alike; rows without an id share one draw. A null text counts as empty,
    and an empty table gives an empty one.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            rows = [
                rearranged(text, "" if i is None else str(i), seed, percent, suffix_first)
                for i, text in zip(ids.to_pylist(), texts_of(batch))
            ]
            if rows:
                yield pa.record_batch([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The original text, put together from a rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
