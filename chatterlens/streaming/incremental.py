"""Exact incremental tables over a keyed message stream.

Messages repeat comment keys: a keyed table keeps the last copy, word counts
keep the first. Which copy wins depends on (timestamp, partition, offset),
not on arrival, so a stream split into micro-batches must reach the same
result as one batch over all messages.

``KeyedChangeLog`` records, per micro-batch, the keys whose winner changed:
the new winner and the one it replaced. Every micro-batch first resolves its
own copies, then compares them with the current winners of the same keys
(a join against earlier batches, pruned on the creation time), and writes the
changes as one idempotent batch partition.

``Summary`` keeps grouped sums over the winners (word totals, headline
figures, series). A batch writes only what it changes: the contributions of new
winners less those of the rows they replace, summed by group. Readers add up
the changes, so what a batch writes depends on the batch and not on all that
was counted before. Now and then the totals so far are written as a base, and
readers start from there. Scores are summed as integers of 1e-4 units, so totals are exact and equal
for every split into micro-batches. A replayed batch finds its changes committed and leaves them alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.sinks.tables import BatchPartitionedTable
from chatterlens.sources.tables import spread

SCORE_UNITS = 10_000  # scores carry 4 decimal places


def score_units(score: Column) -> Column:
    """A 4-place score as an exact integer count of 1e-4 units."""
    return F.round(score * SCORE_UNITS).cast("long")


class KeyedChangeLog:
    """Winners per key across micro-batches, stored as per-batch changes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        row_schema: T.StructType,
        key: list[str],
        version: list[str],
        keep: str,
        prune_on: str | None = "created",
        compact_every: int = 100,
    ):
        if keep not in ("first", "last"):
            raise ValueError("keep must be 'first' or 'last'")
        self.spark = spark
        self.key = key
        self.version = version
        self.keep = keep
        self.prune_on = prune_on
        self.fields = [f for f in row_schema.fields if f.name not in key]
        row = T.StructType(self.fields)
        schema = T.StructType(
            [f for f in row_schema.fields if f.name in key]
            + [T.StructField("new", row), T.StructField("old", row)]
        )
        self.changes = BatchPartitionedTable(spark, f"{root}/changes", schema)
        base_schema = T.StructType(
            [f for f in row_schema.fields if f.name in key] + [T.StructField("cur", row)]
        )
        # Every ``compact_every`` batches the current winners are written as a
        # base; lookups read the newest base and only the changes after it.
        self.bases = BatchPartitionedTable(spark, f"{root}/base", base_schema, column="base_id")
        self.compact_every = compact_every

    def _version(self, s: str) -> Column:
        return F.struct(*[F.col(f"{s}.{v}") for v in self.version])

    def _pick(self, rows: DataFrame) -> DataFrame:
        chooser = F.max_by if self.keep == "last" else F.min_by
        names = [f.name for f in self.fields]
        return rows.groupBy(*self.key).agg(
            chooser(F.struct(*names), F.struct(*self.version)).alias("new")
        )

    def current(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Winner per key (column ``cur``) from batches below ``before``."""
        ch = self.changes.read(before=before).select(*self.key, "new", "batch_id")
        base_ids = [i for i in self.bases.batch_ids() if before is None or i < before]
        earlier = [i for i in self.changes.batch_ids() if before is None or i < before]
        if keys is not None and not earlier and not base_ids:
            keys = None  # nothing recorded yet: no lookup, no pruning bounds to compute
        if base_ids:
            base = self.bases.latest(before=before).select(
                *self.key, F.col("cur").alias("new"), F.lit(base_ids[-1]).cast("long").alias("batch_id")
            )
            ch = base.unionByName(ch.where(F.col("batch_id") > base_ids[-1]))
        if keys is not None:
            if self.prune_on:
                # Parquet statistics skip files outside the batch's creation range.
                bounds = keys.agg(F.min(self.prune_on), F.max(self.prune_on)).first()
                if bounds[0] is None:
                    ch = ch.limit(0)
                else:
                    ch = ch.where(F.col(self.prune_on).between(bounds[0], bounds[1]))
            ch = ch.join(keys.select(*self.key), self.key, "left_semi")
        return ch.groupBy(*self.key).agg(F.max_by("new", "batch_id").alias("cur"))

    def record(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Record the changes a micro-batch makes; returns them as written."""
        cand = self._pick(rows)
        prior = self.current(before=batch_id, keys=cand)
        joined = cand.join(prior, self.key, "left")
        if self.keep == "last":
            beats = self._version("new") > self._version("cur")
        else:
            beats = self._version("new") < self._version("cur")
        changed = joined.where(F.col("cur").isNull() | beats).select(
            *self.key, "new", F.col("cur").alias("old")
        )
        sort_by = [self.prune_on] if self.prune_on else None
        self.changes.write(changed, batch_id, sort_by=sort_by)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.bases.write(self.current(before=batch_id + 1), batch_id, sort_by=sort_by)
        return self.changes.read(only=batch_id).drop("batch_id")

    def table(self) -> DataFrame:
        """The current winners, one row per key."""
        cur = self.current()
        return cur.select(*self.key, *[F.col(f"cur.{f.name}").alias(f.name) for f in self.fields])


@dataclass
class Summary:
    """Grouped sums over winning rows, kept as the changes of each batch.

    ``contributions`` maps flattened winner rows to ``groups`` plus numeric
    ``measures``; a group whose ``count_measure`` falls to zero is dropped.
    """

    name: str
    groups: list[str]
    measures: list[str]
    contributions: Callable[[DataFrame], DataFrame]
    count_measure: str
    schema: T.StructType
    compact_every: int = 100
    changes: BatchPartitionedTable | None = field(default=None, repr=False)
    bases: BatchPartitionedTable | None = field(default=None, repr=False)

    def bind(self, spark: SparkSession, root: str, compact_every: int = 100) -> Summary:
        self.compact_every = compact_every
        self.changes = BatchPartitionedTable(spark, f"{root}/{self.name}/changes", self.schema)
        self.bases = BatchPartitionedTable(spark, f"{root}/{self.name}/base", self.schema, column="base_id")
        return self

    def apply(self, changes: DataFrame, key: list[str], batch_id: int) -> None:
        # The batch's changes come back from a few files; contributions may be
        # text work (word extraction), so spread them over all cores first.
        changes = spread(changes)

        def rows(side: str) -> DataFrame:
            sub = changes.where(F.col(side).isNotNull())
            return sub.select(*key, f"{side}.*")

        plus = self.contributions(rows("new"))
        minus = self.contributions(rows("old")).select(
            *self.groups, *[(-F.col(m)).alias(m) for m in self.measures]
        )
        self.changes.write(self._summed(plus.unionByName(minus)), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.bases.write(self.read(before=batch_id + 1), batch_id)

    def _summed(self, rows: DataFrame) -> DataFrame:
        changed = reduce(or_, [F.col(m) != 0 for m in self.measures])
        sums = rows.groupBy(*self.groups).agg(*[F.sum(m).cast("long").alias(m) for m in self.measures])
        return sums.where(changed)

    def read(self, before: int | None = None) -> DataFrame:
        """The totals over all committed batches (those below ``before`` when given)."""
        base_ids = [i for i in self.bases.batch_ids() if before is None or i < before]
        rows = self.changes.read(before=before)
        if base_ids:
            rows = rows.where(F.col("batch_id") > base_ids[-1])
        rows = rows.drop("batch_id").unionByName(self.bases.latest(before=before))
        return self._summed(rows).where(F.col(self.count_measure) != 0)
