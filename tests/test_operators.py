"""Operators against brute-force versions on small rows built here."""

import random
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows

from chatterlens.operators import dedup, serving, words


def test_merge_of_merges_equals_merge(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["x", "y", "z"]), rng.randint(1, 5),
             rng.choice([None, 0.5, -0.25, 0.125])) for _ in range(200)]
    df = spark.createDataFrame(rows, "community string, ngram string, frequency int, mean_sentiment float")
    once = words.merge_word_rows(df)
    halves = words.merge_word_rows(df.where(F.rand(1) < 0.5)).unionByName(
        words.merge_word_rows(df.where(F.rand(1) >= 0.5)))
    twice = words.merge_word_rows(halves)
    cols = ["community", "ngram", "frequency", "mean_sentiment"]
    assert_same_rows(spark_rows(once, cols), spark_rows(twice, cols), tol=1e-12)


def test_min_frequency_applies_after_merge(spark):
    df = spark.createDataFrame([("a", "w", 1, 0.1), ("a", "w", 1, None), ("a", "v", 1, 0.2)],
                               "community string, ngram string, frequency int, mean_sentiment double")
    got = {(r["ngram"], r["frequency"], r["mean_sentiment"])
           for r in words.min_frequency(words.merge_word_rows(df)).collect()}
    assert got == {("w", 2, 0.05)}


def test_latest_and_first_per_key(spark):
    import datetime as dt

    t = dt.datetime(2025, 6, 6)
    rows = [("c1", 1, t, 0, 5, "old"), ("c1", 1, t + dt.timedelta(seconds=9), 0, 9, "new"),
            ("c1", 1, t + dt.timedelta(seconds=9), 1, 2, "newer partition"), ("c2", 2, t, 0, 1, "only")]
    df = spark.createDataFrame(rows, "id string, created long, timestamp timestamp, partition int, offset long, body string")
    last = {r["id"]: r["body"] for r in dedup.latest_per_key(df).collect()}
    first = {r["id"]: r["body"] for r in dedup.first_per_key(df).collect()}
    assert last == {"c1": "newer partition", "c2": "only"}
    assert first == {"c1": "old", "c2": "only"}


def test_distinct_authors_count_null_once(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("a", None), ("a", "X"), (None, None)],
                               "community string, author string")
    got = {r["community"]: r["authors"] for r in serving.distinct_authors(df).collect()}
    assert got == {"a": 3, None: 1}


def test_tag_distribution_keeps_zeros(spark):
    df = spark.createDataFrame([("a", "positive"), ("a", "positive"), ("a", "odd"), ("b", None)],
                               "community string, sentiment_tag string")
    got = {(r["community"], r["sentiment_tag"]): (r["counts"], r["share"])
           for r in serving.tag_distribution(df).collect()}
    assert got[("a", "positive")] == (2, 1.0) and got[("a", "negative")] == (0, 0.0)
    assert got[("b", "neutral")] == (0, None)


def test_top_k_plans_group_limit(spark):
    df = spark.createDataFrame([("a", f"w{i}", i) for i in range(50)], "community string, ngram string, frequency long")
    top = words.top_k_per_group(df, ["community"], 20)
    assert top.count() == 20
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
