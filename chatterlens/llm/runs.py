"""Finding stretches of a text that repeat with a period, and cutting them to one period.

Words are appended to a ``RunFinder``, one or many at a time. Each completed
block of 2, 4, 8, ... words has a catcher, which compares the words that follow
with its own block. A copy at distance p hints at a square: a stretch of p
words that stands twice in a row. The hint is followed in both directions as
far as words p apart are equal, which merges all squares of one period into a
run; a run that reaches the last word goes on with the words appended next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of

#: Shorter stretches are no runs, however often their period fits.
MIN_LENGTH = 12
#: Any square of MIN_LENGTH words or more repeats an aligned block of this size.
FIRST_BLOCK = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _block_hashes(half: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * size`` words, from those of ``size`` words."""
    found = half[: max(len(half) - size, 0)] * _MIX
    found ^= found >> np.uint64(31)
    return (found + half[size:]) * _MIX


class RunFinder:
    """Collects the runs of a growing sequence of words, given as numbers."""

    def __init__(self) -> None:
        self.words = np.empty(0, np.uint64)
        self.hashes: list[np.ndarray] = []  # for each block size, the stretches that start at each word
        self.growing: dict[int, int] = {}  # period: where the stretch with this period that reaches the last word starts
        self.ended: dict[tuple[int, int], int] = {}  # (start, end): smallest period
        self.period = np.empty(0, np.int64)  # of the run found last over each word, or 0
        self.until = np.empty(0, np.int64)  # and its end

    def append(self, words: Iterable[int]) -> None:
        """Take more words, which lets every catcher compare on."""
        old = len(self.words)
        self.words = np.concatenate([self.words, np.asarray(words, np.uint64)])
        more = np.zeros(len(self.words) - old, np.int64)
        self.period, self.until = np.concatenate([self.period, more]), np.concatenate([self.until, more])
        for period, start in list(self.growing.items()):
            differs = self.words[old:] != self.words[old - period : len(self.words) - period]
            self._note(start, old + int(differs.argmax()) if differs.any() else len(self.words), period)
        half, size, level = self.words, FIRST_BLOCK, 0
        while 4 * size - 2 <= len(self.words) or size == FIRST_BLOCK:  # longer periods have no room yet
            if level == len(self.hashes):
                self.hashes.append(np.empty(0, np.uint64))
            done = len(self.hashes[level])
            fresh = _block_hashes(half[done:], size // 2)
            half = self.hashes[level] = np.concatenate([self.hashes[level], fresh])
            for period in self._caught(half, size, done):
                self._follow(period, old)
            size, level = 2 * size, level + 1

    def _caught(self, hashes: np.ndarray, size: int, first: int) -> list[int]:
        """Distances at which stretches from ``first`` on copy a catcher's block, if no known run explains them.

        A square of period p holds an aligned block of at most (p + 1) / 2
        words in its first half, so blocks of one size watch the periods from
        2 * size - 1 to 4 * size - 2: two blocks for each stretch.
        """
        least = 1 if size == FIRST_BLOCK else 2 * size - 1
        blocks = np.repeat(hashes[::size], size)  # for each place, the block that it lies in
        found: set[int] = set()
        for nearest in range(least, 4 * size - 1, size):
            at = max(first, nearest)
            hit = np.flatnonzero(hashes[at:] == blocks[at - nearest : max(len(hashes) - nearest, 0)])
            if len(hit):
                starts = (hit + at - nearest) & -size
                periods = hit + at - starts
                known = self.period[starts]
                explained = (known > 0) & (periods % np.maximum(known, 1) == 0)
                explained &= self.until[starts] >= hit + at + size
                found.update(periods[~explained & (periods <= 4 * size - 2)].tolist())
        return sorted(found)

    def _follow(self, period: int, old: int) -> None:
        """Note the stretches with this period that hold a word from ``old`` on."""
        if period in self.growing:
            return
        same = np.concatenate([[False], self.words[period:] == self.words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edges[::2].tolist(), (edges[1::2] + period).tolist()):
            if end > old:
                self._note(start, end, period)

    def _note(self, start: int, end: int, period: int) -> None:
        known = int(self.period[start])
        if 0 < known < period and period % known == 0 and self.until[start] >= end:
            self.growing.pop(period, None)  # a multiple of the period of a run found before
            return
        if end == len(self.words):
            self.growing[period] = start
        else:
            self.growing.pop(period, None)
        if end - start >= max(MIN_LENGTH, 2 * period):
            self.period[start:end], self.until[start:end] = period, end
            if end < len(self.words):
                self.ended[start, end] = min(period, self.ended.get((start, end), period))

    def runs(self) -> list[Run]:
        """All runs of the words so far, by start, then period."""
        found = dict(self.ended)
        end = len(self.words)
        for period, start in self.growing.items():
            if end - start >= max(MIN_LENGTH, 2 * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((Run(s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r.start, r.period))


def numbered_words(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def runs_of(words: list[bytes]) -> list[Run]:
    finder = RunFinder()
    finder.append(numbered_words(words))
    return finder.runs()


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed): where each text repeats with a period, and the text with each run cut to one period.

    Words stand between ASCII white space. A run is a stretch of at least 12
    words and two periods, as long as it goes; ``runs`` holds its first word's
    number, its length and its smallest period. ``collapsed`` joins the words
    left by single spaces.

    A null or empty text has no words and no runs. Repeated rows and rows
    without an id are treated like any other, and an empty table gives an
    empty one.
    """
    found = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rest = [], []
            for text in texts_of(batch):
                words = text.split()
                mine = runs_of(words)
                runs.append([r._asdict() for r in mine])
                rest.append(b" ".join(collapsed(words, mine)))
            columns = [batch.column("doc_id"), pa.array(runs, found), pa.array(rest, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
    return rows.withColumn("collapsed", F.col("collapsed").cast("string"))
