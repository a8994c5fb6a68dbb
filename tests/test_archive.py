"""The comment archive and the hourly summaries against SQL, over several runs and odd names."""

import datetime as dt
import os
import uuid

import pytest
from helpers import assert_same_rows, duckdb_frame, rows_of, spark_rows
from pyspark.sql import functions as F

from chatterlens.plans import archive
from chatterlens.sinks.archive import add_to_archive, archived_comments, create_archive
from chatterlens.storage import new_folder


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_archive_equals_sql(spark, folder):
    found = archive.archive_comments(spark, folder)
    expected = duckdb_frame(folder, archive.ARCHIVE_COMMENTS_SQL)
    expected["day"] = expected["day"].dt.date
    assert_same_rows(spark_rows(found, found.columns), rows_of(expected, found.columns))


def files_of(root: str) -> dict[str, float]:
    names = [os.path.join(path, f) for path, _, files in os.walk(root) for f in files if f.endswith(".parquet")]
    return {name: os.path.getmtime(name) for name in names}


def test_runs_add_up_and_leave_other_parts_alone(spark):
    names = ["Abc", "abc", "abc ", "", None, "a/b=c%20", "é漢", "1", "2025-01-01"]
    rows = [(f"i{k}", 86_400 * (k // 9 % 3) + k, names[k % len(names)], None) for k in range(200)]
    comments = spark.createDataFrame(rows, "id string, created int, community string, timestamp timestamp")
    table, root = f"archive_{uuid.uuid4().hex}", new_folder(spark, "test_archive")
    create_archive(spark, table, comments, root)
    add_to_archive(comments.where("created % 2 = 0"), table)
    add_to_archive(comments.where("created % 3 > 0"), table)
    add_to_archive(comments, table)
    before = files_of(root)
    assert len(before) == 27  # one file for each of nine names and three days
    add_to_archive(comments, table)
    create_archive(spark, table, comments, root)
    assert files_of(root) == before
    add_to_archive(spark.createDataFrame([("new", 5, "abc", None)], comments.schema), table)
    assert len(files_of(root).keys() & before.keys()) == 26
    whole = archived_comments(spark, table).where("id != 'new'")
    assert sorted(r.id for r in whole.collect()) == sorted(r[0] for r in rows)
    assert whole.select("id", "created", "community").exceptAll(comments.select("id", "created", "community")).isEmpty()
    assert whole.where(F.unix_seconds("timestamp") != F.col("created")).isEmpty()
    day = dt.date(1970, 1, 2)
    part = archived_comments(spark, table, [None, "abc "], day, day)
    assert {r.id for r in part.collect()} == {i for i, t, c, _ in rows if c in (None, "abc ") and t // 86_400 == 1}
    assert len(part.inputFiles()) >= 2
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan or "PartitionFilters: [isnotnull(day" in plan


def test_edited_comments_replace_their_former_version(spark):
    rows = [("a", 5, "c", "old"), ("b", 6, "c", None), ("c", 90_000, "c", "x")]
    schema = "id string, created int, community string, body string"
    comments = spark.createDataFrame(rows, schema).withColumn("timestamp", F.lit(None).cast("timestamp"))
    table = f"archive_{uuid.uuid4().hex}"
    create_archive(spark, table, comments, new_folder(spark, "test_archive"))
    add_to_archive(comments, table)
    edited = spark.createDataFrame([("a", 5, "c", "new"), ("b", 6, "c", None)], schema)
    add_to_archive(edited.withColumn("timestamp", F.lit(None).cast("timestamp")), table)
    assert {(r.id, r.body) for r in spark.table(table).collect()} == {("a", "new"), ("b", None), ("c", "x")}
