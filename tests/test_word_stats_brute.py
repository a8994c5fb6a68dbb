"""Word and pair statistics against plain-Python counting over the stored rows."""

from collections import defaultdict

from brute_text import content_words
from helpers import assert_same_rows, spark_rows

from chatterlens.functions.text import default_stop_words
from chatterlens.plans import stored


def _brute(rows, stop, pairs=False):
    freq, total, scored = defaultdict(int), defaultdict(float), defaultdict(int)
    for r in rows:
        words = content_words(r["body"], stop)
        units = [f"{a} {b}" for a, b in zip(words, words[1:])] if pairs else words
        for w in units:
            k = (r["community"], w)
            freq[k] += 1
            if r["sentiment_score"] is not None:
                total[k] += float(r["sentiment_score"])
                scored[k] += 1
    return [(c, w, n, (total[(c, w)] / scored[(c, w)]) if scored[(c, w)] else None)
            for (c, w), n in freq.items()]


def test_word_and_pair_stats_match_brute_force(spark, data_root):
    stop = set(default_stop_words())
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        rows = spark.read.parquet(f"{data_dir}/stored_comments.parquet").select(
            "community", "body", "sentiment_score").collect()
        cols = ["community", "ngram", "frequency", "mean_sentiment"]
        assert_same_rows(spark_rows(stored.word_stats(spark, data_dir), cols), _brute(rows, stop))
        expected_pairs = [r for r in _brute(rows, stop, pairs=True) if r[2] >= 2]
        pair_cols = ["community", "bigram", "frequency", "mean_sentiment"]
        assert_same_rows(spark_rows(stored.bigram_stats(spark, data_dir), pair_cols), expected_pairs)
