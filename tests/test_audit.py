"""The audit of the message stream against SQL, with and without lost offsets."""

import os

import pytest
from helpers import TABLES, assert_same_rows, duckdb_frame, rows_of, spark_rows
from pyspark.sql import functions as F

from chatterlens.plans import audit
from chatterlens.storage import new_folder


def same_as_sql(found, folder):
    expected = duckdb_frame(folder, audit.STREAM_AUDIT_SQL)
    assert_same_rows(spark_rows(found, found.columns), rows_of(expected, found.columns))


@pytest.mark.parametrize("size", [1_000_000, 50])
def test_lost_offsets_are_found(spark, small_dir, tmp_path, monkeypatch, size):
    monkeypatch.setattr(audit, "OFFSET_RANGE", size)
    for table in TABLES[1:]:
        os.symlink(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    messages = spark.read.parquet(f"{small_dir}/comment_messages.parquet")
    low = messages.agg(F.min("offset")).first()[0]
    at = F.col("offset") - low
    gone = (at % 7 == 3) | at.between(40, 230) | (at < 5)
    messages.where(~gone).coalesce(1).toPandas().to_parquet(tmp_path / "comment_messages.parquet", coerce_timestamps="us")
    lost = f"{new_folder(spark, 'test_lost')}/lost"
    same_as_sql(audit.stream_audit(spark, str(tmp_path), lost), tmp_path)
    rows = spark.read.parquet(lost)
    missing = rows.select(F.explode(F.sequence("first_lost", "last_lost")).alias("offset"))
    last = messages.where(~gone).agg(F.max("offset")).first()[0]
    expected = messages.where(gone & (at >= 5) & (F.col("offset") < last)).select("offset")
    assert missing.exceptAll(expected).isEmpty() and expected.exceptAll(missing).isEmpty()
