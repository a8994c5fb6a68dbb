"""Spark word extraction against a plain-Python version of the same rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute_text import content_words as brute_words

from chatterlens.functions.text import content_words, default_stop_words


def _spark_words(spark, bodies, stop):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    return {r["i"]: r["w"] for r in df.select("i", content_words(F.col("body"), stop).alias("w")).collect()}


def test_stored_bodies_match(spark, data_root):
    stop = default_stop_words()
    for folder in ("sf0.01", "odd"):
        bodies = [r["body"] for r in spark.read.parquet(f"{data_root}/{folder}/stored_comments.parquet").select("body").collect()]
        got = _spark_words(spark, bodies, stop)
        for i, body in enumerate(bodies):
            assert got[i] == brute_words(body, set(stop)), body


# Characters that stress the rules: URL parts, symbols, runs, ASCII and other white space.
ALPHABET = list("aAbBz09 .:/-'!?\t\n\r\x0b\x0c") + ["www.", "http://", "https://", ".com", "é", " ", "​", "ooo", "   "]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=25).map("".join), min_size=1, max_size=20))
def test_random_texts_match(spark, bodies):
    stop = default_stop_words()
    got = _spark_words(spark, bodies, stop)
    for i, body in enumerate(bodies):
        assert got[i] == brute_words(body, set(stop)), repr(body)
