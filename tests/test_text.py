"""Text cleaning, tokenizing and stop words on small rows built here."""

import pytest
from pyspark.sql import functions as F

from chatterlens.functions import text as tx


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "body string")
    return df.select(expr(F.col("body")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "body,expected",
    [
        ("Check https://a.org/x?y=1 now", "Check  now"),
        ("see foo.com/bar", "see /bar"),
        ("my.community rocks", "munity rocks"),
        ("HTTP://X.ORG", "HTTP://X.ORG"),
        (" www.example.org", " "),
        (None, None),
    ],
)
def test_strip_urls(spark, body, expected):
    assert _one(spark, body, tx.strip_urls) == expected


@pytest.mark.parametrize(
    "body,expected",
    [
        ("end.Start café", "endStart caf"),
        ("don't", "dont"),
        ("left - - right", "left   right"),
        ("\ttab​zero ", "\ttabzero"),
    ],
)
def test_strip_symbols(spark, body, expected):
    assert _one(spark, body, lambda c: tx.strip_symbols(tx.strip_urls(c))) == expected


@pytest.mark.parametrize(
    "body,expected",
    [
        ("sooo goood", "s gd"),
        ("paid 1000 in 2024", "paid 1 in 2024"),
        ("left   right", "leftright"),
        ("aAa\n\n\nb2b", "aAa\n\n\nb2b"),
        ("xxxyyy", ""),
    ],
)
def test_strip_repeats(spark, body, expected):
    assert _one(spark, body, tx.strip_repeats) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("aAa\n\n\nb2b", ["aaa", "", "", "b2b"]),
        ("", [""]),
        ("\n\n", []),
        ("\tA b\n", ["", "a", "b"]),
        (None, None),
    ],
)
def test_tokenize_follows_java_split(spark, text, expected):
    assert _one(spark, text, tx.tokenize) == expected


def test_content_words(spark):
    stop = tx.default_stop_words()
    assert len(stop) == 186
    got = _one(spark, "I don't think it isn't LOL", lambda c: tx.content_words(c, stop))
    assert got == ["think", "isnt"]
    assert _one(spark, "paid 1000 in 2024 b2b 1st", lambda c: tx.content_words(c, stop)) == ["paid", "b2b", "1st"]
    assert _one(spark, None, lambda c: tx.content_words(c, stop)) == []
    assert _one(spark, "spam spam spam", lambda c: tx.content_words(c, stop)) == ["spam", "spam", "spam"]


def test_adjacent_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c", "b"],), (["a"],), ([],)], "w array<string>")
    got = [r["p"] for r in df.select(tx.adjacent_pairs("w").alias("p")).collect()]
    assert got == [["a b", "b c", "c b"], [], []]
