"""Round trips and error bounds for jobs without a SQL statement of their result."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows

from chatterlens.plans import backfill, messages
from chatterlens.sources import messages as msg
from chatterlens.streaming import jobs

FIELDS = ["id", "author", "body", "score", "created", "community", "flair"]


def test_json_publish_round_trip(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        published = messages.json_publish(spark, data_dir)
        again = msg.decode_messages(
            published.select("partition", "offset", F.col("payload").cast("binary").alias("value"))
        )
        original = messages.json_decode(spark, data_dir).where(F.col("id").isNotNull())
        cols = ["partition", "offset", *FIELDS]
        assert_same_rows(spark_rows(again, cols), spark_rows(original, cols))


def test_published_dump_payloads_decode_to_their_columns(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        published = backfill.publish_dump_comments(spark, data_dir)
        decoded = published.select(
            *FIELDS, F.struct(*msg.decoded_fields(F.col("payload").cast("binary"))).alias("_d")
        )
        bad = decoded.where(~F.struct(*FIELDS).eqNullSafe(F.col("_d")))
        assert bad.count() == 0
        assert published.count() == spark.read.parquet(f"{data_dir}/comment_dumps.parquet").count()


def test_stream_source_returns_the_table(spark, data_dir):
    got = jobs.stream_source(spark, data_dir)
    table = spark.read.parquet(f"{data_dir}/comment_messages.parquet")
    cols = ["topic", "partition", "offset", "timestamp", "timestampType"]
    assert_same_rows(spark_rows(got, cols), spark_rows(table, cols))
    assert got.select(F.sum(F.length("value"))).first()[0] == table.select(F.sum(F.length("value"))).first()[0]


def test_distinct_author_estimates_within_bound(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        estimates = {r["community"]: r["authors_estimate"]
                     for r in messages.approx_distinct_authors(spark, data_dir).collect()}
        decoded = messages.project_comment(spark, data_dir).where(F.col("community").isNotNull())
        exact = {r["community"]: r["n"] for r in decoded.groupBy("community")
                 .agg(F.count_distinct("author").alias("n")).collect()}
        assert set(estimates) == set(exact)
        for c, n in exact.items():
            assert abs(estimates[c] - n) <= max(0.1 * n, 3), (c, n, estimates[c])


def test_top_word_estimates_within_bound(spark, data_dir):
    exact = messages.global_word_stats(spark, data_dir).where(F.col("community").isNotNull()).collect()
    by_community: dict = {}
    for r in exact:
        by_community.setdefault(r["community"], {})[r["ngram"]] = r["frequency"]
    listed: dict = {}
    for r in messages.approx_top_words(spark, data_dir).collect():
        listed.setdefault(r["community"], []).append((r["rank"], r["ngram"], r["frequency_estimate"]))
    assert set(listed) == set(by_community)
    for c, counts in by_community.items():
        e = 0.001 * sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        kth = ranked[min(20, len(ranked)) - 1]
        rows = sorted(listed[c])
        assert [r[0] for r in rows] == list(range(1, min(20, len(counts)) + 1))
        names = {n for _, n, _ in rows}
        for _, n, est in rows:
            assert abs(est - counts[n]) <= e and counts[n] >= kth - 2 * e
        assert all(n in names for n, f in counts.items() if f > kth + 2 * e)
