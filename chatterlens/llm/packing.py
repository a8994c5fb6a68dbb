"""Packing token sequences into fixed windows by the sum-of-squares rule.

Each task packs its documents as they come. A document's full windows are
cut off first. The rest goes to the open window whose new fill level leaves
the smallest sum of squared counts over all levels, which keeps windows from
piling up at fills that no later document completes. What is still open at
the end of a task is joined into full windows, and the last tokens form
windows of power-of-two lengths, which need no padding.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of

WINDOW = 1024
END_OF_DOCUMENT = 0
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A piece of a document: its id, first token, tokens, and the document's token count.
Piece = tuple[object, int, np.ndarray, int]


class Packer:
    """Sum-of-squares packing with one counter per fill level."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows at each fill; 0 and window stay empty
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id: object, tokens: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the windows that it fills."""
        n, w = len(tokens), self.window
        for start in range(0, n - n % w, w):
            yield [(doc_id, start, tokens[start : start + w], n)]
        if size := n % w:
            piece = (doc_id, n - size, tokens[n - size :], n)
            level = self.level_for(size)
            held = self.open[level].pop() if level else []
            held.append(piece)
            self.levels[level] -= level > 0
            if level + size == w:
                yield held
            else:
                self.levels[level + size] += 1
                self.open[level + size].append(held)

    def level_for(self, size: int) -> int:
        """The fill level whose window, given ``size`` more tokens, leaves the smallest sum of squares; 0 opens one."""
        before = self.levels[: self.window - size + 1]
        change = 2 * (self.levels[size:] - before) + 2
        change[-1] = 1 - 2 * before[-1]  # a full window leaves the count
        change[0] = 2 * self.levels[size] + 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())  # among equals, the fullest

    def finish(self) -> Iterator[list[Piece]]:
        """Join what is open into full windows and, at the end, windows of power-of-two lengths."""
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        left = sum(len(p[2]) for p in pieces)
        room, held = 0, []
        for doc_id, start, tokens, total in pieces:
            while len(tokens):
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                part, tokens = tokens[:room], tokens[room:]
                held.append((doc_id, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield held
                    held = []


def load_encoding(path: str):
    """A byte-level BPE tokenizer from a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(texts: Iterable[bytes], encoding, end: int = END_OF_DOCUMENT) -> Iterator[np.ndarray]:
    for text in texts:
        ids = encoding.encode_ordinary(text.decode("utf-8", "replace"))
        ids.append(end)
        yield np.array(ids, "<u4")


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Every document's tokens, cut into pieces and packed into windows; one row per piece.

    ``vocabulary`` is the path of a tiktoken rank file, read by the driver
    and sent to the executors. Each text is followed by token 0.
    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers.
    ``sequence_id`` and ``offset`` say where it lies; ``start`` is its first
    token's position in its document.

    A null text counts as empty and gives the closing token alone. Repeated
    rows are packed each time, a null id stays null, and an empty table gives
    an empty one.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def rows(windows: Iterable[list[Piece]], first: int) -> Iterator[tuple]:
        for sequence, held in enumerate(windows, first):
            offset = 0
            for doc_id, start, tokens, total in held:
                yield doc_id, start, len(tokens), tokens.tobytes(), total, sequence, offset
                offset += len(tokens)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*found)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(SparkFiles.get(name)), Packer(window)
        sequence = TaskContext.get().partitionId() << 40

        def filled() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), encoded(texts_of(batch), encoding)):
                    yield from packer.add(doc_id, tokens)
            yield from packer.finish()

        found, size = [], 0
        for row in rows(filled(), sequence):
            found.append(row)
            size += row[2]
            if size >= 1 << 21:
                yield batch_of(found)
                found, size = [], 0
        if found:
            yield batch_of(found)

    schema = (
        "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
