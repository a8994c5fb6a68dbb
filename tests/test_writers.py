"""Write steps: saved tables, versioned upserts and table creation."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows

from chatterlens.operators import words
from chatterlens.plans import backfill, messages, stored
from chatterlens.sinks.writers import create_comment_tables
from chatterlens.streaming.jobs import new_run_dir


def test_saved_tables_read_back(spark, data_dir):
    root = new_run_dir(spark, "test_writers")
    stored.save_repaired_comments(spark, data_dir, f"{root}/repaired")
    repaired = spark.read.parquet(f"{root}/repaired")
    assert repaired.count() == spark.read.parquet(f"{data_dir}/stored_comments.parquet").count()
    assert repaired.where(F.col("timestamp") != F.timestamp_seconds("created")).count() == 0
    messages.save_undecodable_messages(spark, data_dir, f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/quarantine").count() == messages.undecodable_messages(spark, data_dir).count()
    backfill.save_backfill_word_counts(spark, data_dir, f"{root}/words")
    cols = ["community", "ngram", "frequency", "mean_sentiment"]
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/words"), cols),
                     spark_rows(backfill.backfill_word_counts(spark, data_dir), cols))


def test_create_comment_tables(spark):
    location = new_run_dir(spark, "test_catalog")
    create_comment_tables(spark, "chatterlens_test", location)
    create_comment_tables(spark, "chatterlens_test", location)
    assert spark.table("chatterlens_test.comments").columns[:3] == ["id", "author", "body"]
    assert spark.table("chatterlens_test.word_table").count() == 0
