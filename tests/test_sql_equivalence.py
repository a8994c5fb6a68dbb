"""Jobs against the same results stated in DuckDB SQL over the same tables."""

import pytest

from chatterlens.plans import messages


def test_community_summary_equals_plain_composition(spark, data_root):
    """The one-pass summary equals counting messages and figures over the last copies."""
    from chatterlens.functions.sentiment import with_sentiment
    from chatterlens.operators import dedup, serving
    from chatterlens.plans.context import JobContext
    from chatterlens.sources import messages as msg

    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        ctx = JobContext(spark, data_dir)
        decoded = msg.decode_messages(ctx.tables.comment_messages, keep=("partition", "offset", "timestamp"))
        counts = {r["community"]: r["count"] for r in decoded.groupBy("community").count().collect()}
        latest = dedup.latest_per_key(dedup.with_key(decoded))
        figures = {r["community"]: r for r in serving.headline_figures(with_sentiment(latest, ctx.sentiment)).collect()}
        got = messages.community_summary(spark, data_dir).collect()
        assert {r["community"] for r in got} == set(counts)
        for r in got:
            assert r["messages"] == counts[r["community"]]
            f = figures.get(r["community"])
            if f is None:
                assert r["comments"] == 0 and r["mean_score"] is None
            else:
                assert (r["comments"], r["authors"], r["positive"], r["neutral"], r["negative"]) == (
                    f["comments"], f["authors"], f["positive"], f["neutral"], f["negative"])
                assert (r["mean_score"] is None) == (f["mean_score"] is None)
                if r["mean_score"] is not None:
                    assert abs(r["mean_score"] - f["mean_score"]) < 1e-12
