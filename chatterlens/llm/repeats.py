"""Finding strings of a fixed width that also start in an earlier document.

Every window of ``width`` units (bytes or words) has an anchor: the short
stretch inside it with the smallest hash. Equal windows have equal anchors,
so only windows whose anchor occurs in several documents can repeat.

Texts are kept in compressed blocks, dealt once by their numbers, so that
answers come to the blocks and the texts stay where they are. A text that a
smaller id holds as a whole is found by its digest and takes no further part.
Each block asks, with numbers alone, which of its anchors other documents hold. Neighbouring windows with
such an anchor form a run; a block sends the text of each distinct run once.
The runs of an anchor meet in one task, where the caller's search compares
their windows, and the block learns the earliest document of each window. An
anchor with too many differing runs is split: its windows are dealt by their
beginnings, which grow longer until each group fits a task. Copies do not
crowd an anchor, because each block sends a run once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of, whole_groups
from chatterlens.llm.exact import task_prefix
from chatterlens.llm.katz import packed, unpacked
from chatterlens.storage import kept_by_key, stored

STEP = 0x9E3779B97F4A7C15
#: An anchor with more differing runs than this does not go to a task as a whole.
CROWDED = 1 << 14
#: Bytes of text read before a block closes.
BLOCK_BYTES = 1 << 20
#: Bytes of text for each group that anchors are dealt to.
GROUP_BYTES = 8 << 20
#: Bytes of differing runs that are compared at once, but for the runs of a single anchor.
SEARCH_BYTES = 1 << 18

#: Takes runs (their units, and how many windows start in each) and gives each window a class:
#: equal windows have equal classes.
Search = Callable[[list, list[int]], list[np.ndarray]]


@dataclass(frozen=True)
class Units:
    """How a text is read: its units, a hash for each, and their bytes put together again."""

    split: Callable[[bytes], object]
    hashes: Callable[[object], np.ndarray]
    join: Callable[[object], bytes]
    width: int
    anchor: int


_POWERS: dict[int, np.ndarray] = {}


def _powers(step: int, n: int) -> np.ndarray:
    """The first n powers of a number modulo 2^64, from a table that grows by doubling."""
    if len(_POWERS.get(step, ())) < n:
        table = np.full(1 << max(16, n.bit_length()), step, np.uint64)
        table[0] = 1
        _POWERS[step] = np.cumprod(table, dtype=np.uint64)
    return _POWERS[step][:n]


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive units, from prefix sums modulo 2^64."""
    n = len(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(STEP, n), dtype=np.uint64)])
    found = (sums[size:] - sums[:-size]) * _powers(pow(STEP, -1, 1 << 64), n - size + 1)
    found ^= found >> np.uint64(32)
    found *= np.uint64(STEP)
    return found ^ (found >> np.uint64(29))


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    least, covered = values, 1
    while 2 * covered <= size:
        least, covered = np.minimum(least[:-covered], least[covered:]), 2 * covered
    n = len(values) - size + 1
    return np.minimum(least[:n], least[size - covered : size - covered + n])


#: Bits of an anchor's number. Two anchors that share one by chance are told apart by their runs.
ANCHOR_BITS = 40


def anchor_numbers(grams: np.ndarray) -> np.ndarray:
    """Evenly spread numbers for hashes, of which the smallest are taken as anchors."""
    return (grams * np.uint64(STEP) >> np.uint64(64 - ANCHOR_BITS)).view(np.int64)


def anchors(hashes: np.ndarray, units: Units) -> np.ndarray:
    """The number of the anchor of the window that starts at each unit."""
    if len(hashes) < units.width:
        return np.empty(0, np.int64)
    return anchor_numbers(window_minimum(gram_hashes(hashes, units.anchor), units.width - units.anchor + 1))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each start on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum(), dtype=np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts joined and compressed, with their ids, sizes and digests."""

    def closed() -> pa.RecordBatch:
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int64()))]
        digests = pa.array([[blake2b(text, digest_size=16).digest() for text in texts]], pa.list_(pa.binary()))
        data = pa.array([zstandard.compress(b"".join(texts), 6)])
        return pa.record_batch([*columns, digests, data], ["ids", "sizes", "digests", "texts"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield closed()
                ids, texts, size = [], [], 0
    if texts:
        yield closed()


class Block:
    """The texts of a block, read as units that are numbered through, and the anchors of their windows."""

    def __init__(self, row: dict, units: Units):
        ends = np.cumsum(row["sizes"]).tolist()
        data = zstandard.decompress(row["texts"])
        self.units, self.ids, self.copies = units, row["ids"], set(row["copies"] or [])
        self.texts = [data[end - size : end] for end, size in zip(ends, row["sizes"])]
        self.parts = [units.split(text) for text in self.texts]
        self.edges = np.cumsum([0, *map(len, self.parts)])

    def find_anchors(self, groups: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each group, its anchors in order and how many texts hold them."""
        self.hashes = [self.units.hashes(parts) for parts in self.parts]
        self.found = [
            anchors(hashes, self.units) if i is not None and n not in self.copies else np.empty(0, np.int64)
            for n, (i, hashes) in enumerate(zip(self.ids, self.hashes))
        ]
        self.keys, held = np.unique(np.concatenate([np.unique(f) for f in self.found]), return_counts=True)
        self.group = self.keys * groups >> ANCHOR_BITS  # neighbouring numbers, whose differences are small
        for group, at in self.by_group(self.group):
            yield group, self.keys[at], held[at]

    def stretches(self, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring windows of a text with the same anchor, at most ``longest`` at a time.

        For each: the number of its anchor, its text, where it starts there, and how many windows it has.
        """
        found = np.concatenate(self.found)
        sizes = np.array(list(map(len, self.found)))
        text_ends = np.cumsum(sizes)
        change = np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]
        change[(text_ends - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(change)
        counts = np.diff(starts, append=len(found))
        pieces = (counts - 1) // longest + 1
        ends = np.repeat(starts + counts, pieces)
        starts = np.repeat(starts, pieces) + longest * ranges(np.zeros(len(pieces), np.int64), pieces)
        counts = np.minimum(longest, ends - starts)
        key = np.searchsorted(self.keys, found[starts])
        text = np.searchsorted(text_ends, starts, side="right")
        return key, text, starts - (text_ends - sizes)[text], counts

    def differing_runs(self, longest: int) -> np.ndarray:
        """How many different runs each anchor has here, in the order in which ``find_anchors`` gives them."""
        key, text, starts, counts = self.stretches(longest)
        hashes = np.concatenate(self.hashes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(STEP, len(hashes)), dtype=np.uint64)])
        first = self.edges[text] + starts
        inverse = _powers(pow(STEP, -1, 1 << 64), len(hashes) + 1)
        content = (sums[first + counts + self.units.width - 1] - sums[first]) * inverse[first]
        _, at = np.unique(content ^ key.astype(np.uint64) * np.uint64(STEP), return_index=True)
        return np.bincount(key[at], minlength=len(self.keys))

    @staticmethod
    def by_group(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
        return ((int(groups[a]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:]) if b > a)

    def runs(self, answers: list[dict], kind: int, longest: int) -> Iterator[tuple]:
        """For each group, the distinct runs around anchors of a kind, and where they stand. Runs of kind 2 are single windows."""
        answers = sorted(answers, key=lambda a: a["group"])
        kinds = np.concatenate([np.frombuffer(zstandard.decompress(a["kinds"]), np.uint8) for a in answers])
        key, text, starts, counts = self.stretches(longest)
        mine = np.flatnonzero(kinds[key] == kind)
        mine = mine[np.argsort(key[mine], kind="stable")]
        key, text, starts, counts = key[mine], text[mine], starts[mine], counts[mine]
        if kind == 2:
            key, text, starts = np.repeat(key, counts), np.repeat(text, counts), ranges(starts, counts)
            counts = np.ones(len(starts), np.int64)
        for group, at in self.by_group(self.group[key]):
            runs: dict[bytes, list] = {}
            places = []
            columns = (c[at].tolist() for c in (text, starts, counts, self.keys[key]))
            for t, start, count, anchor in zip(*columns):
                piece = self.units.join(self.parts[t][start : start + count + self.units.width - 1])
                run = runs.setdefault(piece, [len(runs), anchor & 0xFFFFFFFF, len(piece), count, self.ids[t]])
                run[4] = min(run[4], self.ids[t])
                places.append((run[0], start))
            table = np.array([tuple(run[1:]) for run in runs.values()], _RUN)
            placed = np.array(places, np.int64)
            placed[:, 1] += self.edges[text[at]]
            yield group, list(runs), table, np.array(list(map(tuple, placed.tolist())), _PLACE)

    def covered(self, answers: list[dict]) -> list[np.ndarray]:
        """For each text, which of its units lie in a window that an earlier document holds."""
        marks = np.zeros(self.edges[-1] + 1, np.int64)
        ids = np.array([i or 0 for i in self.ids], np.int64)
        for answer in answers:
            places, counts = unpacked(answer["places"], _PLACE), unpacked(answer["counts"], _NUMBER)
            earliest = unpacked(answer["earliest"], _NUMBER)
            each = counts[places["run"]]
            windows = ranges(places["start"].astype(np.int64), each)
            text = np.searchsorted(self.edges, places["start"], side="right") - 1
            known = earliest[ranges((np.cumsum(counts) - counts)[places["run"]], each)]
            windows = windows[known < np.repeat(ids[text], each)]
            np.add.at(marks, windows, 1)
            np.add.at(marks, windows + self.units.width, -1)
        gone = np.split(np.cumsum(marks[:-1]) > 0, self.edges[1:-1])
        for n in self.copies:
            gone[n] = np.full(len(gone[n]), len(gone[n]) >= self.units.width)
        return gone


_NUMBER = np.dtype("<i8")
_RUN = np.dtype([("anchor", "<u4"), ("size", "<i8"), ("count", "<i8"), ("owner", "<i8")])
_PLACE = np.dtype([("run", "<u4"), ("start", "<u4")])


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    """Rows of numbers and bytes."""
    columns = [pa.array(c, pa.binary() if isinstance(c[0], bytes) else pa.int64()) for c in zip(*rows)]
    return pa.record_batch(columns, names.split())


def _anchor_kinds(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """For each anchor that a block asks about: 0 if one document holds it, 1 if several do, 2 if it also has more than ``most`` runs."""
    for table in whole_groups(batches, "group", 1 << 18):
        asked = [np.cumsum(unpacked(a, _NUMBER)) for a in table.column("anchors").to_pylist()]
        held, runs = (np.concatenate([unpacked(h, _NUMBER) for h in table.column(c).to_pylist()]) for c in ("held", "runs"))
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        several, crowded = np.bincount(which, held)[which] > 1, np.bincount(which, runs)[which] > most
        kinds = np.split(several.astype(np.uint8) + (several & crowded), np.cumsum(list(map(len, asked)))[:-1])
        columns = (table.column(c).to_pylist() for c in ("group", "block"))
        rows = [(g, b, int(k.max() == 2), zstandard.compress(k.tobytes())) for g, b, k in zip(*columns, kinds)]
        yield _batch(rows, "group block crowded kinds")


def common_parts(parts: list, anchor: np.ndarray, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """For each run, from where to where another run with its anchor may hold the same units.

    Runs are laid on each other at their anchors and followed to both sides,
    unit by unit, for as long as another run goes on in the same way. A window
    that two runs share lies in what they share. Where an anchor stands
    several times in one run, its runs are left whole.
    """
    hashes = np.concatenate([units.hashes(p) for p in parts])
    sizes = np.array(list(map(len, parts)))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    grams = anchor_numbers(gram_hashes(hashes, units.anchor)) & 0xFFFFFFFF
    run = np.repeat(np.arange(len(parts)), sizes)[: len(grams)]
    at = np.flatnonzero(grams == anchor[run])
    at = at[at + units.anchor <= ends[run[at]]]
    once = ~np.isin(anchor, anchor[np.bincount(run[at], minlength=len(parts)) != 1])
    at = at[once[run[at]]]
    run = run[at]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(STEP, len(hashes)), dtype=np.uint64)])
    inverse = _powers(pow(STEP, -1, 1 << 64), len(hashes))
    first, last = starts.copy(), ends.copy()
    first[run], last[run] = at, at + units.anchor
    for more in range(1, units.width - units.anchor + 1):
        for left, right, edge, side in ((at - more, at + units.anchor, first, 0), (at, at + units.anchor + more, last, 1)):
            inside = np.flatnonzero((left >= starts[run]) & (right <= ends[run]))
            keys = (sums[right[inside]] - sums[left[inside]]) * inverse[left[inside]]
            _, which, held = np.unique(keys, return_inverse=True, return_counts=True)
            shared = inside[held[which] > 1]
            edge[run[shared]] = (left, right)[side][shared]
    return first - starts, last - starts


def earliest_owners(pieces: list[bytes], counts: np.ndarray, owners: np.ndarray, units: Units, search: Search) -> np.ndarray:
    """For each window of each run, the smallest id among the runs that hold it."""
    classes = np.concatenate(search([units.split(p) for p in pieces], counts.tolist()))
    _, classes = np.unique(classes, return_inverse=True)
    least = np.full(classes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, np.repeat(owners, counts))
    return least[classes]


def _earliest_of_texts(
    texts: list[bytes], text: np.ndarray, windows: np.ndarray, owner: np.ndarray, anchor: np.ndarray, units: Units, search: Search
) -> np.ndarray:
    """The smallest id for each window of runs that are given by the number of their text."""
    owners = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(owners, text, owner)
    counts, anchors_of = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    counts[text], anchors_of[text] = windows, anchor
    first, earliest = np.cumsum(counts) - counts, np.repeat(owners, counts)
    together = defaultdict(list)
    for number, key in enumerate(anchors_of.tolist()):
        together[key].append(number)
    differing = [numbers for numbers in together.values() if len(numbers) > 1]
    todo, size = [], 0
    for n, numbers in enumerate(differing, 1):
        todo += numbers
        size += sum(len(texts[i]) for i in numbers)
        if size >= SEARCH_BYTES or n == len(differing):
            found = earliest_owners([texts[i] for i in todo], counts[todo], owners[todo], units, search)
            earliest[ranges(first[todo], counts[todo])] = found
            todo, size = [], 0
    return earliest[ranges(first[text], windows)]


def _compared_runs(table: pa.Table, units: Units, search: Search) -> pa.RecordBatch:
    """For each block, the earliest document of every window of its runs."""
    numbers: dict[bytes, int] = {}
    held, which = [], []
    for runs, texts in zip(table.column("runs").to_pylist(), table.column("pieces").to_pylist()):
        runs, data = unpacked(runs, _RUN), zstandard.decompress(texts)
        ends = np.cumsum(runs["size"])
        pieces = [data[a:b] for a, b in zip((ends - runs["size"]).tolist(), ends.tolist())]
        held.append(runs)
        which.append(np.array([numbers.setdefault(p, len(numbers)) for p in pieces]))
    pieces, every, at = list(numbers), np.concatenate(held), np.concatenate(which)
    owners = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(owners, at, every["owner"])
    counts, anchor = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    counts[at], anchor[at] = every["count"], every["anchor"]
    first = np.cumsum(counts) - counts
    earliest = np.repeat(owners, counts)

    # An anchor with a single run has nothing to compare. Of the others, only what two runs may share is.
    _, which_anchor, runs_of = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(runs_of[which_anchor] > 1)
    if len(several):
        parts = [units.split(pieces[r]) for r in several.tolist()]
        starts, ends = common_parts(parts, anchor[several], units)
        long = np.flatnonzero(ends - starts >= units.width)
        spans = zip(long.tolist(), starts[long].tolist(), ends[long].tolist())
        several, starts, windows = several[long], starts[long], (ends - starts)[long] - units.width + 1
        texts: dict[bytes, int] = {}
        text = np.array([texts.setdefault(units.join(parts[i][a:b]), len(texts)) for i, a, b in spans], np.int64)
        found = _earliest_of_texts(list(texts), text, windows, owners[several], anchor[several], units, search)
        earliest[ranges(first[several] + starts, windows)] = found
    columns = (table.column(c).to_pylist() for c in ("block", "places"))
    rows = [
        (block, places, packed(counts[w]), packed(earliest[ranges(first[w], counts[w])]))
        for block, places, w in zip(*columns, which)
    ]
    return _batch(rows, "block places counts earliest")


_ANSWER = "block long, places binary, counts binary, earliest binary"


def _split_anchors(windows: DataFrame, units: Units, search: Search) -> DataFrame:
    """Answers for single windows (block, places, owner, text) whose anchors are crowded."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "prefix", SEARCH_BYTES):
            owners = table.column("owner").to_numpy()
            found = earliest_owners(texts_of(table), np.ones(len(table), np.int64), owners, units, search)
            columns = [table.column(c).combine_chunks() for c in ("block", "places")]
            yield pa.record_batch([*columns, pa.array(found)], ["block", "places", "earliest"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = packed(np.ones(1, _NUMBER))
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("block", "places", "earliest")))
            rows = [(block, places, one, packed(np.array([least], _NUMBER))) for block, places, least in rows]
            if rows:
                yield _batch(rows, "block places counts earliest")

    dealt = windows.withColumn("prefix", task_prefix(windows))
    below = (
        dealt.where("prefix != text")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(compare, "block long, places binary, earliest long")
    )
    # Where a beginning has grown to the whole window, its group holds equal windows only.
    whole = dealt.where("prefix = text").select("block", "places", "owner", "text")
    earliest = whole.groupBy("text").agg(F.min("owner").alias("earliest"))
    return below.union(whole.join(earliest, "text").select("block", "places", "earliest")).mapInArrow(answer, _ANSWER)


def _copies(blocks: DataFrame) -> DataFrame:
    """For each block, the places of texts that a smaller id holds as a whole."""
    texts = F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "text")
    held = stored(blocks.select("block", texts).select("block", "place", "text.ids", "text.digests"), "digests")
    first = held.groupBy("digests").agg(F.min("ids").alias("first"), F.count("ids").alias("held"))
    later = held.join(first.where("held > 1").drop("held"), "digests").where("ids > first")
    return stored(later.groupBy("block").agg(F.collect_list("place").alias("copies")), "copies")


def without_repeats(
    docs: DataFrame, units: Units, search: Search, result: Callable[[bytes, np.ndarray], tuple], schema: str
) -> DataFrame:
    """``result`` of every whole text and its covered units, after the document's id."""
    longest, most = units.width - units.anchor + 1, CROWDED
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = rows.mapInArrow(_blocks, "ids array<long>, sizes array<long>, digests array<binary>, texts binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = kept_by_key(blocks.withColumn("block", F.monotonically_increasing_id()), "block", parts)
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0]
    groups = 1 + (size or 0) // GROUP_BYTES
    blocks = blocks.drop("digests").join(_copies(blocks), "block", "left")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, units)
                asked = list(block.find_anchors(groups))
                if asked:
                    edges = np.cumsum([len(keys) for _, keys, _ in asked])[:-1]
                    out = [
                        (g, row["block"], packed(np.diff(keys, prepend=0)), packed(held), packed(runs))
                        for (g, keys, held), runs in zip(asked, np.split(block.differing_runs(longest), edges))
                    ]
                    yield _batch(out, "group block anchors held runs")

    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of each group, and with group -1 the single windows of crowded anchors."""
        names = "group block owner runs places pieces"
        for batch in batches:
            for row in batch.to_pylist():
                block, number = Block(row, units), row["block"]
                list(block.find_anchors(groups))
                for group, pieces, runs, places in block.runs(row["answers"], 1, longest):
                    data = zstandard.compress(b"".join(pieces))
                    yield _batch([(group, number, 0, packed(runs), packed(places), data)], names)
                for _, pieces, runs, places in block.runs(row["answers"], 2, longest) if row["crowded"] else ():
                    places = places[np.argsort(places["run"], kind="stable")]
                    each = np.split(places["start"], np.flatnonzero(np.diff(places["run"])) + 1)
                    starts = [packed(np.array([(0, s) for s in found.tolist()], _PLACE)) for found in each]
                    rows = zip(runs["owner"].tolist(), starts, pieces)
                    yield _batch([(-1, number, owner, b"", start, piece) for owner, start, piece in rows], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 1 << 18):
            yield _compared_runs(table, units, search)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, units)
                out = [result(text, gone) for text, gone in zip(block.texts, block.covered(row["answers"] or []))]
                yield pa.record_batch([pa.array(block.ids, pa.int64()), *map(pa.array, zip(*out))], names=names)

    asked = blocks.mapInArrow(ask, "group long, block long, anchors binary, held binary, runs binary")
    kinds = stored(
        asked.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(lambda batches: _anchor_kinds(batches, most), "group long, block long, crowded long, kinds binary"),
        "anchors",
    )
    known = kinds.repartition(parts, "block").groupBy("block").agg(
        F.collect_list(F.struct("group", "kinds")).alias("answers"), F.max("crowded").alias("crowded")
    )
    runs = blocks.join(known, "block").mapInArrow(
        run_rows, "group long, block long, owner long, runs binary, places binary, pieces binary"
    )
    crowded = not kinds.where("crowded = 1").isEmpty()
    if crowded:
        runs = stored(runs, "runs")  # read twice, and costly to find
    answers = (
        runs.where("group >= 0")
        .drop("owner")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare, _ANSWER)
    )
    if crowded:
        windows = runs.where("group < 0").select("block", "places", "owner", F.col("pieces").alias("text"))
        answers = answers.union(_split_anchors(stored(windows, "windows"), units, search))
    found = answers.repartition(parts, "block").groupBy("block").agg(F.collect_list(F.struct("places", "counts", "earliest")).alias("answers"))
    return blocks.join(found, "block", "left").mapInArrow(finish, f"doc_id long, {schema}")
