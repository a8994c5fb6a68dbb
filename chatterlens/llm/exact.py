"""Exact duplicate documents by distributed radix partitioning.

Documents are split by their leading bytes, again and again, until a group is
small enough for one task; there the splitting goes on until each group is a
single text or its texts have ended, and then they are equal. No digest takes
part. Copies that lie in the same input partition are joined before the
texts move, so even a text that a third of all rows share reaches its task
once per partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.batches import texts_of, whole_groups
from chatterlens.storage import ROW, numbered, stored

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes by which documents are first split; each further split looks at four times as many.
FIRST_SPLIT = 8
#: A group of more texts than this is split further before it goes to a task.
GROUP_TEXTS = 50_000
#: Nor may a group hold more than this share of all texts.
GROUP_SHARE = 1 / 256


def equal_groups(texts: list[bytes]) -> Iterator[list[int]]:
    """Positions of equal texts, by recursive splitting on successive bytes.

    The digits grow in width, so a shared beginning of any length takes few steps.
    """
    todo = [(list(range(len(texts))), 0, FIRST_SPLIT)]
    while todo:
        group, at, width = todo.pop()
        if len(group) == 1:
            yield group
            continue
        split = defaultdict(list)
        for i in group:
            split[texts[i][at : at + width]].append(i)
        for digit, part in split.items():
            if len(digit) < width:  # these texts have ended
                yield part
            else:
                todo.append((part, at + width, 4 * width))


_COLLAPSED = pa.schema(
    [
        ("row", pa.int64()),
        ("text", pa.binary()),
        ("names", pa.list_(pa.int64())),
        ("best", pa.int32()),
        ("best_id", pa.int64()),
        ("best_chars", pa.int64()),
    ]
)


def _rank(doc_id: int | None, chars: int) -> tuple:
    """The longest original stays, then the smallest id; rows without an id come last."""
    return -chars, doc_id is None, doc_id or 0


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the equal texts of a batch: the text without white space, all names, and the best row."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts = [t.translate(None, WHITE_SPACE) for t in texts_of(batch)]
        members = list(zip(batch.column("doc_id").to_pylist(), batch.column("chars").to_pylist()))
        names = batch.column("name").to_pylist()
        out = []
        for row, group in enumerate(equal_groups(texts), row):
            best = min(range(len(group)), key=lambda i: _rank(*members[group[i]]))
            out.append((row, texts[group[0]], [names[i] for i in group], best, *members[group[best]]))
        row += 1
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _COLLAPSED)], schema=_COLLAPSED)


def task_prefix(texts: DataFrame) -> Column:
    """For each text, leading bytes that few texts share, or the whole text.

    Prefixes that too many texts share are counted by Spark and listed here:
    at most one per ``GROUP_TEXTS`` texts, or 256.
    """
    limit = min(GROUP_TEXTS, int(texts.count() * GROUP_SHARE) + 1)
    prefix, open_texts, width, splits = F.lit(b""), texts, FIRST_SPLIT, []
    while True:
        head = F.expr(f"substring(text, 1, {width})")
        counts = open_texts.where(F.length("text") >= width).groupBy(head.alias("head")).count()
        crowded = [r["head"] for r in counts.where(F.col("count") > limit).collect()]
        splits.append((head, crowded))
        if not crowded:
            break
        open_texts = open_texts.where(head.isin([F.lit(bytes(h)) for h in crowded]))
        width *= 4
    prefix = splits[-1][0]
    for head, crowded in reversed(splits[:-1]):
        prefix = F.when(head.isin([F.lit(bytes(h)) for h in crowded]), prefix).otherwise(head)
    return prefix


def exact_duplicates(
    docs: DataFrame, describe: Callable[[bytes], str] | None = None, name: str = "doc_id"
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, description): which document stands for each text.

    Texts are equal when they are identical without ASCII white space. Of
    equal texts the row with the most code points in its original text stays,
    then the smallest id. ``describe`` is applied once to each distinct
    normalised text; without it ``description`` is null. ``name`` is the column
    of numbers that stands for a row in the result, in place of ``doc_id``.

    A null text counts as empty. Repeated rows count each time, and one of
    them stays. Rows without an id rank behind all others of their length. An empty table
    gives an empty one.
    """
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(name).cast("long").alias("name"),
        "text",
        chars.alias("chars"),
    )
    texts = stored(
        narrow.mapInArrow(
            _collapse, "row long, text binary, names array<long>, best int, best_id long, best_chars long"
        ),
        "exact_duplicates",
    )
    names = ["row", "keep_row", "keep_id", "group_size", "description"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "prefix"):
            found = texts_of(table)
            columns = (table.column(c).to_pylist() for c in ("row", "best_id", "best_chars", "size"))
            rows = list(zip(*columns))
            out: list[tuple] = []
            for group in equal_groups(found):
                best = min((rows[i] for i in group), key=lambda r: (*_rank(r[1], r[2]), r[0]))
                size = sum(rows[i][3] for i in group)
                said = describe(found[group[0]]) if describe else None
                out += [(rows[i][0], best[0], best[1], size, said) for i in group]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    decisions = (
        texts.select("row", "text", "best_id", "best_chars", F.size("names").cast("long").alias("size"))
        .withColumn("prefix", task_prefix(texts))
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(decide, "row long, keep_row long, keep_id long, group_size long, description string")
    )
    return (
        texts.select("row", "best", F.posexplode("names").alias("at", name))
        .join(decisions, "row")
        .select(
            name,
            "keep_id",
            "group_size",
            ((F.col("row") == F.col("keep_row")) & (F.col("at") == F.col("best"))).alias("kept"),
            "description",
        )
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns, chosen as in ``exact_duplicates``.

    Rows are told apart by their place, so repeated ids and missing ones make no difference.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")), "distinct_documents")  # apart from any column's name
    texts = rows.select(ROW, "doc.doc_id", "doc.text")
    dropped = exact_duplicates(texts, name=ROW).where("not kept").select(ROW)
    return rows.join(dropped, ROW, "left_anti").select("doc.*")
