"""Backfill rules on the test tables and on rows built here."""

from pyspark.sql import functions as F

from chatterlens.plans import backfill
from chatterlens.plans.backfill import _best_dump_copy


def test_best_dump_copy(spark):
    rows = [("k", 1, "b", 5, "body2", "c", None), ("k", 1, "a", 5, "body1", "c", None),
            ("k", 1, "z", 6, None, "c", None), ("m", 2, "b", None, "x", "c", None),
            ("m", 2, "a", 1, "y", "c", None)]
    df = spark.createDataFrame(rows, "id string, created long, author string, score int, body string, community string, flair string")
    got = {r["id"]: (r["score"], r["body"]) for r in _best_dump_copy(df).collect()}
    assert got == {"k": (6, None), "m": (1, "y")}


def test_backfill_merge_one_row_per_key(spark, data_dir):
    merged = backfill.backfill_merge(spark, data_dir)
    assert merged.count() == merged.select("id", "created").distinct().count()
    assert {r["source"] for r in merged.select("source").distinct().collect()} <= {"stream", "dump"}


def test_reconcile_statuses(spark, data_dir):
    rec = backfill.dump_stream_reconcile(spark, data_dir)
    counts = {r["status"]: r["count"] for r in rec.groupBy("status").count().collect()}
    assert set(counts) <= {"both", "dump_only", "stream_only"}
    assert rec.where((F.col("status") != "both") & F.col("body_matches").isNotNull()).count() == 0
