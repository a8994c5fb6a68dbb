"""Lexicon scoring against hand-worked cases and its bounds on real bodies."""

import pytest
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import SentimentModel, add_sentiment_score, sentiment_tag


@pytest.fixture(scope="module")
def toy_model(spark):
    # A made-up lexicon with invented valences, only for these worked cases.
    lexicon = spark.createDataFrame(
        [("good", 2.0), ("great", 3.0), ("love", 3.0), ("best", 3.0), (":)", 2.0), ("ok", 0.2),
         ("bad", -2.5), ("awful", -3.0), ("hate", -3.0), ("stupid", -2.0), ("meh", -0.1)],
        "token string, valence double",
    )
    modifiers = spark.createDataFrame(
        [("very", "booster"), ("really", "booster"), ("slightly", "dampener"),
         ("barely", "dampener"), ("not", "negator"), ("never", "negator")],
        "word string, kind string",
    )
    return SentimentModel.from_tables(lexicon, modifiers)


CASES = [
    ("good", 0.4588), ("bad", -0.5423), ("not good", -0.3570), ("very good", 0.5095),
    ("slightly bad", -0.4951), ("GOOD film", 0.5766), ("GOOD FILM", 0.4588),
    ("good!!", 0.5550), ("good but bad", -0.5789), ("ok", 0.0516), ("meh", -0.0258),
    ("table chair!!!", 0.0), ("", 0.0), (None, None),
    ("good, good.", 0.7184), ("don't hate it", 0.4973), ("really really good", 0.5531),
]


def test_worked_scores(spark, toy_model):
    df = spark.createDataFrame([(b,) for b, _ in CASES], "body string")
    got = {r["body"]: r["sentiment_score"] for r in add_sentiment_score(df, toy_model).collect()}
    for body, expected in CASES:
        if expected is None:
            assert got[body] is None
        else:
            assert got[body] == pytest.approx(expected, abs=1e-4), body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_scorer(spark, data_root, folder):
    from brute_scorer import score

    from chatterlens.plans.context import JobContext

    ctx = JobContext(spark, f"{data_root}/{folder}")
    lexicon = {r["token"]: r["valence"] for r in ctx.tables.lexicon.collect()}
    kinds = {r["word"]: r["kind"] for r in ctx.tables.modifiers.collect()}
    rows = add_sentiment_score(ctx.tables.stored_comments.select("id", "body"), ctx.sentiment).collect()
    assert rows
    mismatched = [
        (r["body"], r["sentiment_score"], score(r["body"], lexicon, kinds))
        for r in rows
        if (r["sentiment_score"] is None) != (score(r["body"], lexicon, kinds) is None)
        or (r["sentiment_score"] is not None
            and abs(r["sentiment_score"] - score(r["body"], lexicon, kinds)) > 1e-4)
    ]
    assert not mismatched, mismatched[:3]


def test_tag_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.0499,), (-0.05,), (None,)], "s double")
    tags = [r["t"] for r in df.select(sentiment_tag("s").alias("t")).collect()]
    assert tags == ["positive", "neutral", "neutral", "negative", "neutral"]


def test_scores_bounded_on_stored_bodies(spark, data_dir):
    from chatterlens.plans.context import JobContext

    ctx = JobContext(spark, data_dir)
    scored = add_sentiment_score(ctx.tables.stored_comments.select("id", "body"), ctx.sentiment)
    stats = scored.agg(
        F.min("sentiment_score").alias("lo"), F.max("sentiment_score").alias("hi"),
        F.count_if(F.col("body").isNull() != F.col("sentiment_score").isNull()).alias("bad_nulls"),
    ).first()
    assert -1.0 <= stats["lo"] and stats["hi"] <= 1.0
    assert stats["bad_nulls"] == 0


def test_plan_has_no_python(spark, toy_model):
    df = add_sentiment_score(spark.createDataFrame([("good",)], "body string"), toy_model)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tokens_are_stripped_without_a_pattern(spark, toy_model):
    bodies = [("(good)\x1d!!bad!!",), ("caf\u00e9\u00a0'good'",), ("...",)]
    df = add_sentiment_score(spark.createDataFrame(bodies, "body string"), toy_model)
    assert "regexp_replace(" not in df._jdf.queryExecution().executedPlan().toString()
    found = [r.sentiment_score for r in df.collect()]
    assert found == pytest.approx([-0.3956, 0.4588, 0.0], abs=1e-4)


def test_large_lexicon_scores_alike(spark, data_dir):
    from chatterlens.plans.context import JobContext

    ctx = JobContext(spark, data_dir)
    # Words that no comment uses must not change a score.
    unused = spark.range(250_000).select(F.concat(F.lit("unused"), "id").alias("token"), F.lit(1.0).alias("valence"))
    lexicon = ctx.tables.lexicon.select("token", "valence").unionByName(unused)
    large = SentimentModel.from_tables(lexicon, ctx.tables.modifiers)
    bodies = ctx.tables.stored_comments.select("id", "body").limit(200)
    small = {r["id"]: r["sentiment_score"] for r in add_sentiment_score(bodies, ctx.sentiment).collect()}
    assert small == {r["id"]: r["sentiment_score"] for r in add_sentiment_score(bodies, large).collect()}


def test_repeated_tokens_and_lexicons_too_large_for_a_plan(spark, monkeypatch):
    # Invented valences; the larger of the two for "good" counts.
    lexicon = spark.createDataFrame([("good", 1.0), ("good", 2.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("not", "negator"), ("not", "negator")], "word string, kind string")
    model = SentimentModel.from_tables(lexicon, modifiers)
    df = spark.createDataFrame([("good",)], "body string")
    assert add_sentiment_score(df, model).first()["sentiment_score"] == pytest.approx(0.4588, abs=1e-4)
    monkeypatch.setattr("chatterlens.functions.sentiment.MAX_INLINE_ENTRIES", 0)
    with pytest.raises(ValueError, match="too many"):
        SentimentModel.from_tables(lexicon, modifiers)
