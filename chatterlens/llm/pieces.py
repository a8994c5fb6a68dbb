"""Encoding text into SentencePiece ids and back, with scores shared between words.

Each word with its leading space is split into the pieces whose scores add up
to the most. The best scores up to each character depend only on what stands
before it. So a batch's distinct words are sorted, which walks their trie
depth first, and each word starts from the scores that it shares with the
word before it.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Bytes of text whose words are sorted together.
SORTED_BYTES = 8 << 20
#: Words whose pieces a task remembers between sorts.
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log probabilities; the word mark is a plain space."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float
    spelling: list[bytes]

    @cached_property
    def endings(self) -> dict[str, tuple[int, float]]:
        """The pieces and, at a score of minus infinity, all strings that pieces end in."""
        tails = {piece[i:]: (-1, -math.inf) for piece in self.pieces for i in range(1, len(piece))}
        return tails | self.pieces


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A unigram model states log probabilities. A merge-based model only ranks
    its pieces; they then get the probabilities of Zipf's law for their rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {i: model.get_score(i) for i in plain}
    used = [i for i in plain if scores[i] > -1e6 and MARK not in model.id_to_piece(i)[1:]]
    if all(scores[i] == int(scores[i]) for i in used):
        total = math.log(sum(1 / (r + 2.7) for r in range(size)))
        scores |= {i: -math.log(-scores[i] + 2.7) - total for i in used}
    pieces = {model.id_to_piece(i).replace(MARK, " "): (i, scores[i]) for i in used}
    spelling = [model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        spelling[i] = bytes([b])
    return Vocabulary(pieces, byte_ids, min(scores[i] for i in used) - 1, spelling)


def best_pieces(words: Iterable[str], vocabulary: Vocabulary) -> Iterator[tuple[str, list[int]]]:
    """The best-scoring pieces of each word, in sorted order of the words."""
    ending = vocabulary.endings.get
    before = ""
    scores: list[float] = [0.0]  # the best up to each character
    steps: list[tuple[int, int]] = [(0, -1)]  # where its last piece starts, and the piece's id; -1 for bytes
    for word in sorted(words):
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del scores[shared + 1 :], steps[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = scores[end - 1] + vocabulary.byte_score * len(word[end - 1].encode())
            step = (end - 1, -1)
            start = end - 1
            while start >= 0 and (found := ending(word[start:end])):  # else no longer piece ends here either
                if scores[start] + found[1] >= best:
                    best, step = scores[start] + found[1], (start, found[0])
                start -= 1
            scores.append(best)
            steps.append(step)
        ids, at = [], len(word)
        while at:
            start, piece = steps[at]
            ids += [piece] if piece >= 0 else [vocabulary.byte_ids[b] for b in reversed(word[start:at].encode())]
            at = start
        ids.reverse()
        yield word, ids
        before = word


def encode_texts(texts: pa.StringArray, vocabulary: Vocabulary, known: dict[str, list[int]]) -> pa.ListArray:
    """Ids of each text; ``known`` carries the pieces of earlier words along.

    Only distinct words are looked at one by one; Arrow puts their pieces in place.
    """
    filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    split = pc.split_pattern(texts.filter(filled), " ")
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = {" " + word for word in distinct if word not in known}
    known.update((word[1:], ids) for word, ids in best_pieces(new, vocabulary))
    pieces = pa.array(map(known.__getitem__, distinct), pa.list_(pa.int32())).take(words.indices)
    counts = np.zeros(len(texts), np.int64)
    counts[filled.to_numpy(zero_copy_only=False)] = pc.list_value_length(split).to_numpy()
    ends = np.cumsum(counts)
    offsets = pieces.offsets.to_numpy()[np.concatenate([[0], ends])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces.values)


def decode_ids(ids: pa.ListArray, spelling: pa.BinaryArray) -> pa.StringArray:
    """The texts that lists of ids stand for; a null list gives a null text."""
    spelled = spelling.take(ids.flatten())
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int64)
    _, starts, data = spelled.buffers()
    # The spelled pieces lie one after the other, so a text is the stretch from its first piece to its last.
    offsets = np.frombuffer(starts, np.int32, len(spelled) + 1)[np.concatenate([[0], ends])]
    marked = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])
    return pc.if_else(ids.is_valid(), pc.binary_replace_slice(marked, 0, 1, b""), None).cast(pa.string())


def _shared_file(docs: DataFrame, path: str) -> str:
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for every whole text, with the SentencePiece model at the path ``model``.

    Characters that no piece covers become bytes, so nothing is lost. A null
    or empty text has no ids. Repeated rows are encoded each time, and an
    empty table gives an empty one.
    """
    name = _shared_file(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = load_vocabulary(SparkFiles.get(name)), {}
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SORTED_BYTES
            first = 0
            while first < len(texts):
                last = int(np.searchsorted(ends, ends[first], side="right"))
                ids = encode_texts(texts.slice(first, last - first), vocabulary, known)
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), ids], names=["doc_id", "ids"])
                first = last

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, text): the texts that the ids stand for; null ids give a null text."""
    name = _shared_file(encoded, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(load_vocabulary(SparkFiles.get(name)).spelling, pa.binary())
        for batch in batches:
            text = decode_ids(batch.column("ids"), spelling)
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
