"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint that differs from another in at most three bits agrees with it
on one of four 16-bit bands. Each band's value is an upper node of the index:
its fingerprints meet in one task. There they are sorted by Gray rank, so
that neighbours share many bits, and grouped into nodes that store only the
bits which all members share. The join walks down pairs of nodes and drops a
pair as soon as the differences between the shared bits exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of, whole_groups
from chatterlens.llm.components import connected_components
from chatterlens.storage import ROW, kept, numbered

BITS = 64
WORDS = 3
MAX_BITS = 3
SEED = 42
#: Children of a node.
FANOUT = 8
#: A band value with more fingerprints than this, and than four times the mean, is split into blocks that meet in pairs.
BLOCK = 1024


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """Each bit is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    found = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    if len(found) <= words:
        shingles = iter([b" ".join(found)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
        n = len(found) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 14):
        part = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, BITS // 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, code): every document's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, words) for t in texts_of(batch)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(codes)], names=["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, code long")


# --- the index, inside a task ------------------------------------------------------


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the sequence in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, same: int, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes at most ``max_bits`` apart that agree on the bits of ``same``.

    ``codes`` are sorted by Gray rank. A node keeps the bits that are one in
    all its codes and those that are zero in all. Where two nodes can only
    hold close codes, one pair stands for all of them: every connected group
    is covered, not every pair.
    """
    if not len(codes):
        return
    ones, zeros = [codes], [~codes]
    while len(ones[-1]) > 1:
        starts = np.arange(0, len(ones[-1]), FANOUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], starts))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], starts))
    child_a, child_b = (x.ravel() for x in np.indices((FANOUT, FANOUT)))
    todo = [(len(ones) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 1 << 16:
            todo += [(level, x, y) for x, y in zip(np.array_split(a, 16), np.array_split(b, 16))]
            continue
        apart = (ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b])
        known = (ones[level][a] | zeros[level][a]) & (ones[level][b] | zeros[level][b])
        near = (np.bitwise_count(apart) <= max_bits) & (apart & np.uint64(same) == 0)
        sure = near & (np.bitwise_count(apart | ~known) <= max_bits) & (~known & np.uint64(same) == 0)
        size = FANOUT**level
        if sure.any():
            first_a, first_b = a[sure] * size, b[sure] * size
            yield first_a, first_b
            if level:  # all members of a node stand for each other
                alike = np.unique(np.concatenate([a[sure], b[sure]]))
                member = (alike[:, None] * size + np.arange(size)).ravel()
                inside = member < len(codes)
                yield member[inside], np.repeat(alike * size, size)[inside]
        if level:
            a, b = a[near & ~sure], b[near & ~sure]
            a, b = (a[:, None] * FANOUT + child_a).ravel(), (b[:, None] * FANOUT + child_b).ravel()
            inside = (a <= b) & (b < len(ones[level - 1]))
            todo.append((level - 1, a[inside], b[inside]))


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions, the smallest position that the pairs connect it to."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            differ = low != high
            if not differ.any():
                break
            order = np.argsort(-low[differ], kind="stable")  # of several writes to a label the last, smallest stays
            label[high[differ][order]] = low[differ][order]
            while (label[label] != label).any():
                label = label[label]
    return label


def _links(bands: int, max_bits: int):
    width = BITS // bands

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            band, node = table.column("band").to_numpy(), table.column("node").to_numpy()
            codes = table.column("code").to_numpy().view(np.uint64)
            for k in range(bands):
                mine = band == k
                # The band's bits come first in rank, so that its values are the upper nodes.
                turn = np.uint64((k + 1) * width % BITS)
                back = np.uint64(BITS) - turn if turn else np.uint64(0)
                turned = (codes[mine] >> turn) | (codes[mine] << back) if turn else codes[mine]
                order = np.argsort(gray_rank(turned), kind="stable")
                top = ((1 << width) - 1) << (BITS - width)
                label = spanning_links(len(order), close_pairs(turned[order], top, max_bits))
                ids = node[mine][order]
                linked = ids != ids[label]
                yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[label][linked])], names=["a", "b"])

    return run


def close_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (node, code) at most ``max_bits`` apart.

    ``max_bits + 1`` bands are cut from each code, so two close codes agree on
    one. A band value that holds many fingerprints is split into blocks, and
    every two blocks meet in a task of their own.
    """
    bands = 1 << max_bits.bit_length()  # a power of two above max_bits
    width = BITS // bands
    keyed = codes.select("node", "code", F.explode(F.array(*map(F.lit, range(bands)))).alias("band")).withColumn(
        "value", F.expr(f"shiftrightunsigned(code, band * {width}) & {(1 << width) - 1}")
    )
    block = max(BLOCK, 4 * codes.count() >> width)
    # At most bands * 2^width rows of three numbers, whatever the input.
    large = keyed.groupBy("band", "value").count().where(F.col("count") > block)
    large = large.select("band", "value", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    units = (
        keyed.join(F.broadcast(large), ["band", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("code"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")))
    )
    return (
        units.select("unit", "band", "node", "code")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(_links(bands, max_bits), "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of documents linked by close fingerprints.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id reachable over links, the document's own included. Null and
    empty texts have fingerprint zero and link like any other. Rows with
    equal fingerprints share a component, repeated rows too. A row without an
    id belongs to the group of its fingerprint; where no row of that
    fingerprint has an id, ``component_id`` is null. An empty table gives an
    empty one.
    """
    codes = kept(fingerprints(docs, words))
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("node"))
    groups = connected_components(close_fingerprints(distinct.where("node is not null"), max_bits))
    named = distinct.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return codes.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Rows without an id rank behind all others. Of rows with equal ids one stays in each group.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")), "one_per_group")  # apart from any column's name
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "doc.text"), words, max_bits)
    groups = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc.doc_id"), ROW)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    stays = groups.groupBy("component_id").agg(F.min(rank)[ROW].alias(ROW)).select(ROW)
    return rows.join(stays, ROW, "left_semi").select("doc.*")
