"""Jobs that count words clean every comment once."""

import pytest

from chatterlens.functions.text import URL_PATTERN, strip_urls, with_content_words
from chatterlens.plans import messages


def cleanings(df) -> list[str]:
    """The steps of the plan that delete web addresses, once for each time that they do so."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-").split()[0] for line in plan.splitlines() for _ in range(line.count(URL_PATTERN))]


def test_words_take_one_search_for_each_cleaning_pass(spark):
    comments = spark.createDataFrame([("good day \n\t",), (" \n ",), ("",), ("a\n\nwww.b see c.com",)], "body string")
    df = with_content_words(comments, ["see"], "words")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_replace(") == 3
    assert [r.words for r in df.collect()] == [["good", "day"], [], [], ["a"]]


def test_only_texts_with_a_part_of_an_address_are_searched(spark):
    texts = spark.createDataFrame([("see HTTP://a.b http://a.b x.com! www.c", ), ("a://b .co",), (None,)], "body string")
    df = texts.select(strip_urls("body").alias("left"))
    assert "contains(body" in df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [r.left for r in df.collect()] == ["see HTTP://a.b  !", "a://b .co", None]
