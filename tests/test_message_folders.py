"""Streams over a message table that is a folder of several files; the comments are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatterlens.schemas import ENVELOPE
from chatterlens.streaming import jobs

NOON = dt.datetime(2025, 6, 6, 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Six comments and a later copy of the first, in several files."""
    found = str(tmp_path_factory.mktemp("tables"))
    comment = '{{"id":"a{}","created":1749222000,"community":"c","body":"good day"}}'
    rows = [
        (None, comment.format(i % 6).encode(), "comments", 0, i, NOON + dt.timedelta(seconds=i), 0, [("n", b"1")])
        for i in range(7)
    ]
    tables = {
        "comment_messages": spark.createDataFrame(rows, ENVELOPE).repartition(3),
        "watch_topics": spark.createDataFrame([(NOON, " C ")], "requested_at timestamp, topic string"),
        "lexicon": spark.createDataFrame([("good", 1.9)], "token string, valence double"),
        "modifiers": spark.createDataFrame([("very", "booster")], "word string, kind string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{found}/{name}.parquet")
    return found


def test_stream_enrich_scores_every_message(spark, folder):
    rows = jobs.stream_enrich(spark, folder).collect()
    assert sorted(r.offset for r in rows) == list(range(7))
    assert {r.sentiment_tag for r in rows} == {"positive"}


def test_stream_source_returns_every_message_unchanged(spark, folder):
    sent = spark.read.parquet(f"{folder}/comment_messages.parquet")
    found = jobs.stream_source(spark, folder).select(*sent.columns)
    assert found.count() == 7
    assert found.exceptAll(sent).isEmpty()


def test_watermarked_dedup_drops_the_copy(spark, folder):
    rows = jobs.watermarked_dedup(spark, folder).collect()
    assert sorted(r.id for r in rows) == [f"a{i}" for i in range(6)]


@pytest.mark.parametrize("job", [jobs.stream_source, jobs.watermarked_dedup])
def test_a_topic_without_messages_gives_an_empty_table(spark, tmp_path, job):
    (tmp_path / "comment_messages.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_a_file_that_is_split_into_empty_parts_is_dealt_out(spark, tmp_path):
    from chatterlens.sources.tables import spread

    spark.range(100_000).coalesce(1).write.parquet(str(tmp_path / "one"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # one row group, many splits
    try:
        held = spread(spark.read.parquet(str(tmp_path / "one"))).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(held) >= spark.sparkContext.defaultParallelism
