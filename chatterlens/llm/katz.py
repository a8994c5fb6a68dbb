"""Scoring texts with a Katz backoff model of word pairs, learned from the texts themselves.

The probability of a word after another is its share of the pairs seen,
discounted by Good-Turing; what the discounts set aside goes to words not seen
there, in proportion to their own discounted probability. Each word's backoff
weight makes its probabilities add up to one.

Texts are read once, in blocks of some million words. A block asks two tables
that grow with the texts: one, partitioned by word, for the words that it
holds, and one, partitioned by a pair's first word, for its distinct pairs.
The answers come back as counts, from which the block scores its texts word by
word. Words and pairs travel as sorted and compressed columns, in a few bytes
each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlens.llm.batches import texts_of, whole_groups
from chatterlens.storage import ROW, numbered, stored

#: The word behind the last one; no text contains it, since words hold no white space.
END = b"\n"
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: A further word that every distribution counts as unseen, so that something is left for words to come.
UNSEEN = 0.1
#: Words read before a block closes.
BLOCK_WORDS = 1_000_000
#: Words of text for each group of the word table, which gets the distinct words of every block, and of the pair table.
WORD_GROUP = 20_000_000
PAIR_GROUP = 1_000_000

_TOKEN, _COUNT = np.dtype("<u4"), np.dtype("<i8")
_WORD = np.dtype([("at", "<i8"), ("number", "<i8"), ("count", "<i8")])
_PAIR = np.dtype([("first", "<i8"), ("second", "<i8"), ("known", "<i8"), ("count", "<i8")])


def discounts(seen: list[int]) -> np.ndarray:
    """The factor for each count from 0 to DISCOUNTED, given how many entries have the counts 1, 2, ..., DISCOUNTED + 1.

    Where the numbers of entries give no factor between 0 and 1, as in small
    collections, count r gets r / (r + 1).
    """
    factors = np.ones(DISCOUNTED + 1)
    beyond = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * seen[r] / (r * seen[r - 1]) if seen[r - 1] else 0.0
        factor = (ratio - beyond) / (1 - beyond) if beyond < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else r / (r + 1)
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


class WordShares:
    """Probabilities of single words; all words never learned share what is left."""

    def __init__(self, total: int, distinct: int, seen: list[int]):
        self.total, self.distinct, self.factors = total, distinct, discounts(seen)
        left = sum((1 - self.factors[r]) * r * seen[r - 1] for r in range(1, DISCOUNTED + 1))
        self.unknown = (left + UNSEEN) / (total + UNSEEN)

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) / (self.total + UNSEEN), self.unknown)

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """The logarithm of each word's share with a tenth added to every count, as a plain score to compare with."""
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


def numbering() -> defaultdict[bytes, int]:
    """Gives each new word the next number. Nothing in it refers back to it, so its memory is free once it is dropped."""
    return defaultdict(count().__next__)


def packed(table: np.ndarray) -> bytes:
    """Numbers compressed byte position by byte position, so that high zero bytes take no room."""
    return zstandard.compress(np.ascontiguousarray(table.view(np.uint8).reshape(len(table), -1).T))


def unpacked(data: bytes, dtype: np.dtype) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(columns.T).reshape(-1).view(dtype)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


# --- the word table ----------------------------------------------------------------

_BLOCK = pa.schema(
    [
        ("ids", pa.list_(pa.int64())),
        ("learns", pa.list_(pa.bool_())),
        ("sizes", pa.list_(pa.int64())),
        ("tokens", pa.binary()),
        ("words", pa.binary()),
        ("counts", pa.binary()),
    ]
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the block's own words, with each word and how often the texts to learn from hold it."""

    def closed() -> pa.RecordBatch:
        tokens, sizes = np.concatenate(texts), list(map(len, texts))
        counts = np.bincount(tokens[np.repeat(learns, sizes)], minlength=len(words))
        return _batch([(ids, learns, sizes, packed(tokens), zstandard.compress(b" ".join(words)), packed(counts))], _BLOCK)

    words, ids, learns, texts, size = numbering(), [], [], [], 0
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "learns"))
        for doc_id, taken, text in zip(*columns, texts_of(batch)):
            found = text.lower().split()  # for bytes, only A-Z change and only ASCII white space parts words
            found.append(END)
            texts.append(np.fromiter(map(words.__getitem__, found), _TOKEN, len(found)))
            ids.append(doc_id)
            learns.append(taken)
            size += len(found)
            if size >= BLOCK_WORDS:
                yield closed()
                words, ids, learns, texts, size = numbering(), [], [], [], 0
    if texts:
        yield closed()


_SEEN = [f"seen_{r}" for r in range(1, DISCOUNTED + 2)]
_WORD_QUESTION = pa.schema(
    [("group", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("places", pa.binary())]
)
_WORD_ANSWER = pa.schema(
    [("block", pa.int64()), ("known", pa.binary())]
    + [(c, pa.int64()) for c in ("total", "distinct", *_SEEN)]
)


def _word_questions(block: int, words: list[bytes], counts: np.ndarray, groups: int) -> list[tuple]:
    """A block's words with their counts, dealt to the groups of the word table."""
    group = np.fromiter(map(crc32, words), np.int64, len(words)) % groups
    order = np.argsort(group, kind="stable")
    rows = []
    for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        table = np.zeros(len(at), _WORD)
        table["at"], table["count"] = at, counts[at]
        mine = zstandard.compress(b" ".join([words[i] for i in at.tolist()]))
        rows.append((int(group[at[0]]), block, mine, packed(table)))
    return rows


def _word_answers(table: pa.Table, groups: int) -> pa.RecordBatch:
    """For each block that asks, its words' numbers and total counts; and one row of sums over the group."""
    numbers = numbering()
    places, asked = table.column("places").to_pylist(), []
    for data in table.column("words").to_pylist():
        held = zstandard.decompress(data).split(b" ")
        asked.append(np.fromiter(map(numbers.__getitem__, held), _TOKEN, len(held)))
    totals = np.zeros(len(numbers), np.int64)
    for found, data in zip(asked, places):  # a block names each word once
        totals[found] += unpacked(data, _WORD)["count"]
    rank = np.empty(len(totals), np.int64)
    rank[np.argsort(-totals, kind="stable")] = np.arange(len(totals))  # frequent words get small numbers
    first = table.column("group")[0].as_py()
    rows = []
    for found, data, block in zip(asked, places, table.column("block").to_pylist()):
        known = unpacked(data, _WORD).copy()
        known["number"], known["count"] = rank[found] * groups + first, totals[found]
        rows.append((block, packed(known), *[None] * (2 + len(_SEEN))))
    few = [int((totals == r).sum()) for r in range(1, DISCOUNTED + 2)]
    return _batch([*rows, (None, None, int(totals.sum()), int((totals > 0).sum()), *few)], _WORD_ANSWER)


# --- blocks with known words ---------------------------------------------------------


class Block:
    """One block with what the word table answered: each word's number in the table and its count."""

    def __init__(self, batch: pa.RecordBatch, row: int, groups: int):
        self.sizes = batch.column("sizes")[row].values.to_numpy()
        self.learns = np.repeat(batch.column("learns")[row].values.to_numpy(zero_copy_only=False), self.sizes)
        self.tokens = unpacked(batch.column("tokens")[row].as_py(), _TOKEN)
        self.starts = np.cumsum(self.sizes) - self.sizes
        known = np.concatenate([unpacked(k, _WORD) for k in batch.column("known")[row].as_py()])
        width = len(known) + 1  # the last number stands for the start of a text
        self.number, self.count = np.full(width, -1), np.zeros(width, np.int64)
        self.number[known["at"]], self.count[known["at"]] = known["number"], known["count"]
        self.count[-1] = self.count[self.tokens[-1]]  # texts start as often as they end
        before = np.concatenate([[0], self.tokens[:-1]])
        before[self.starts] = width - 1
        pairs, self.pair = np.unique(before * width + self.tokens, return_inverse=True)
        self.first, self.second = pairs // width, pairs % width
        self.group = self._groups(groups)
        self.order = np.lexsort((self.number[self.second], self.number[self.first], self.group))

    def _groups(self, groups: int) -> np.ndarray:
        """The group of the pair table for each pair: that of its first word, or of a part of the words behind it."""

        def mixed(numbers: np.ndarray) -> np.ndarray:
            found = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            return found ^ (found >> np.uint64(32))

        parts = (1 + 8 * self.count[self.first] // PAIR_GROUP).astype(np.uint64)  # none fills a group alone
        part = mixed(self.number[self.second]) % parts
        return (mixed(self.number[self.first] + 1) + part) % np.uint64(groups)

    def questions(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each group its pairs in order, and how often texts to learn from hold them."""
        counts = np.bincount(self.pair[self.learns], minlength=len(self.order))
        for at in np.split(self.order, np.flatnonzero(np.diff(self.group[self.order].astype(np.int64))) + 1):
            table = np.empty(len(at), _PAIR)
            table["first"], table["second"] = self.number[self.first[at]], self.number[self.second[at]]
            table["known"], table["count"] = self.count[self.second[at]], counts[at]
            yield int(self.group[at[0]]), table

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value of its words."""
        return np.add.reduceat(values, self.starts)

    def backoff(self, weights: pa.StructArray | None) -> np.ndarray:
        """The backoff weight of each word of the block; 1 for those that are given none."""
        if not weights:
            return np.ones(len(self.number))
        words, given = (weights.field(c).to_numpy() for c in ("word", "weight"))
        order = np.argsort(words)
        at = order[np.minimum(np.searchsorted(words, self.number, sorter=order), len(words) - 1)]
        return np.where(words[at] == self.number, given[at], 1.0)

    def scores(self, counts: np.ndarray, back: np.ndarray, words: WordShares, factors: np.ndarray) -> np.ndarray:
        """The logarithm of each text's probability, from the counts of all pairs in order and the backoff weights."""
        seen = np.empty(len(self.order), np.int64)
        seen[self.order] = counts
        direct = discounted(seen, factors) / (self.count[self.first] + UNSEEN)
        lower = back[self.first] * words.of(self.count[self.second])
        return self.sums(np.log10(np.where(seen > 0, direct, lower))[self.pair])


# --- the pair table ----------------------------------------------------------------

_PAIR_QUESTION = pa.schema([("group", pa.int64()), ("block", pa.int64()), ("pairs", pa.binary())])
_PAIR_ANSWER = pa.schema(
    [("block", pa.int64()), ("group", pa.int64()), ("counts", pa.binary()), ("open", pa.list_(pa.int64()))]
    + [(c, pa.int64()) for c in ("word", "total", *_SEEN)]
    + [("covered", pa.float64())]
)


def _pair_answers(table: pa.Table, words: WordShares) -> Iterator[pa.RecordBatch]:
    """Answers to the blocks that ask, and for each first word what its backoff weight is made of.

    An answer lists the count of each pair, and the first words of pairs never
    seen. A first word's row says how many of its pairs were seen once, twice
    and so on, and how probable the words behind it are on their own.
    """
    asked = [unpacked(d, _PAIR) for d in table.column("pairs").to_pylist()]
    edges = np.cumsum(list(map(len, asked)))[:-1]
    pairs = np.concatenate(asked)
    del asked
    order = np.lexsort((pairs["second"], pairs["first"]))
    first, second = pairs["first"][order], pairs["second"][order]
    fresh = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    totals = np.add.reduceat(pairs["count"][order], np.flatnonzero(fresh))
    counts = np.empty(len(pairs), np.int64)
    counts[order] = totals[np.cumsum(fresh) - 1]
    answers = np.split(counts, edges)
    missing = [np.unique(f[c == 0]) for f, c in zip(np.split(pairs["first"], edges), answers)]
    places = (table.column(c).to_pylist() for c in ("block", "group"))
    blank = [None] * (len(_SEEN) + 3)
    yield _batch([(*row, *blank) for row in zip(*places, map(packed, answers), missing)], _PAIR_ANSWER)

    del answers, missing, counts
    seen = totals > 0
    first, totals = first[fresh][seen], totals[seen]
    if len(first):
        starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        shares = words.of(pairs["known"][order][fresh][seen])
        few = [np.add.reduceat((totals == r).astype(np.int64), starts) for r in range(1, DISCOUNTED + 2)]
        sums = [np.add.reduceat(totals, starts), *few, np.add.reduceat(shares, starts)]
        columns = [*[[None] * len(starts)] * 4, first[starts], *sums]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PAIR_ANSWER)], schema=_PAIR_ANSWER)


# --- the model ---------------------------------------------------------------------


def _sums(table: DataFrame, columns: list[str]) -> list[int]:
    return [int(x or 0) for x in table.agg(*(F.sum(c) for c in columns)).first()]


def _answered(questions: DataFrame, answer: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: pa.Schema) -> DataFrame:
    """What a table says to its questions, each group of which meets in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 1 << 16):  # compressed; unpacked, a group takes some 100 MB
            yield from answer(table)

    sorted_questions = questions.repartition("group").sortWithinPartitions("group")
    return stored(sorted_questions.mapInArrow(run, from_arrow_schema(schema)), "katz")


def katz_scores(docs: DataFrame, learns: Column) -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) for every text.

    The model learns from the rows where ``learns`` is true. Words are
    lower-cased and stand between ASCII white space; the end of a text counts
    as a word too. ``score`` is the base-10 logarithm of the text's
    probability, ``base_score`` the same from single words with a tenth added
    to every count. ``n_known`` counts the words that were learned.

    A null text counts as empty. Repeated rows are learned and scored each
    time. Rows without an id are scored; they are learned from if ``learns``
    is true for them. An empty table gives an empty one.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("learns")
    )
    blocks = numbered(rows.mapInArrow(_blocks, from_arrow_schema(_BLOCK)), "katz").withColumnRenamed(ROW, "block")
    size = _sums(blocks.select(F.explode("sizes").alias("n")), ["n"])[0]
    word_groups, pair_groups = 1 + size // WORD_GROUP, 1 + size // PAIR_GROUP

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "counts"))):
                held = zstandard.decompress(words).split(b" ")
                yield _batch(_word_questions(block, held, unpacked(counts, _COUNT), word_groups), _WORD_QUESTION)

    questions = blocks.select("block", "words", "counts").mapInArrow(ask_words, from_arrow_schema(_WORD_QUESTION))
    word_table = _answered(questions, lambda table: [_word_answers(table, word_groups)], _WORD_ANSWER)
    total, distinct, *seen = _sums(word_table, ["total", "distinct", *_SEEN])
    words = WordShares(total, distinct, seen)
    known = word_table.where("block is not null").groupBy("block").agg(F.collect_list("known").alias("known"))
    coded = blocks.drop("words", "counts").join(known, "block")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column("block").to_pylist()):
                found = [(g, block, packed(p)) for g, p in Block(batch, row, pair_groups).questions()]
                yield _batch(found, _PAIR_QUESTION)

    questions = coded.mapInArrow(ask_pairs, from_arrow_schema(_PAIR_QUESTION))
    pair_table = _answered(questions, lambda table: _pair_answers(table, words), _PAIR_ANSWER)
    factors = discounts(_sums(pair_table, _SEEN))

    # What a word's discounts leave, shared among the words never seen behind it.
    left = sum((F.col(c) * float((1 - factors[r]) * r) for r, c in enumerate(_SEEN[:DISCOUNTED], 1)), F.lit(UNSEEN))
    free = F.greatest(1 - F.col("covered"), F.lit(float(words.unknown)))
    followed = pair_table.where("word is not null").groupBy("word")
    followed = followed.agg(*(F.sum(c).alias(c) for c in ("total", *_SEEN, "covered")))
    weights = followed.select("word", (left / (F.col("total") + UNSEEN) / free).alias("weight"))
    answered = pair_table.where("block is not null")
    needed = answered.select("block", F.explode("open").alias("word")).distinct().join(weights, "word")
    needed = needed.groupBy("block").agg(F.collect_list(F.struct("word", "weight")).alias("weights"))
    answers = answered.groupBy("block").agg(F.collect_list(F.struct("group", "counts")).alias("answers"))

    def scored(batch: pa.RecordBatch, row: int) -> pa.RecordBatch:
        block = Block(batch, row, pair_groups)
        parts = sorted(batch.column("answers")[row].as_py(), key=lambda a: a["group"])
        counts = np.concatenate([unpacked(a["counts"], _COUNT) for a in parts])
        back = block.backoff(batch.column("weights")[row].values)
        single = block.count[block.tokens]
        columns = [
            batch.column("ids")[row].values,
            batch.column("learns")[row].values,
            block.sizes,
            block.sums((single > 0).astype(np.int64)),
            np.full(len(block.sizes), total),
            block.sums(words.smoothed(single)),
            block.scores(counts, back, words, factors),
        ]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCORE)], schema=_SCORE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield scored(batch, row)

    return coded.join(answers, "block").join(needed, "block", "left").mapInArrow(score, from_arrow_schema(_SCORE))


_SCORE = pa.schema(
    [("doc_id", pa.int64()), ("learned", pa.bool_())]
    + [(c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")]
    + [(c, pa.float64()) for c in ("base_score", "score")]
)
