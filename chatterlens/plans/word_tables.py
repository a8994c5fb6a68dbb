"""Jobs over stored word rows: merging, filtering, ranking and upserting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import words
from chatterlens.plans.context import JobContext
from chatterlens.plans.ingest import maintain_word_table_batch


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobContext(spark, data_dir).tables.word_tallies


def merge_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.merge_word_rows(_tallies(spark, data_dir))


def min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.min_frequency(merge_word_stats(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.top_words(min_frequency(spark, data_dir))


def top_words_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.top_words_overall(_tallies(spark, data_dir))


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_polarity(top_words(spark, data_dir))


def word_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word rows merged with fresh counts from the message stream."""
    stored = _tallies(spark, data_dir).select(
        "community", "ngram", F.col("frequency").cast("long"), F.col("mean_sentiment").cast("double")
    )
    fresh = maintain_word_table_batch(spark, data_dir)
    return words.merge_word_rows(stored.unionByName(fresh))


# --- the same results in DuckDB SQL, tables registered as views under their names ---

MERGE_WORD_STATS_SQL = """
SELECT community, ngram, sum(frequency) AS frequency,
       sum(CASE WHEN mean_sentiment IS NOT NULL THEN frequency * CAST(mean_sentiment AS DOUBLE) END)
         / sum(frequency) AS mean_sentiment
FROM word_tallies
GROUP BY community, ngram
"""

MIN_FREQUENCY_SQL = "SELECT * FROM (" + MERGE_WORD_STATS_SQL + ") WHERE frequency >= 2"

TOP_WORDS_SQL = """
SELECT community, rank, ngram, frequency, mean_sentiment FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY community ORDER BY frequency DESC, ngram ASC) AS INTEGER) AS rank
  FROM (""" + MIN_FREQUENCY_SQL + """)
) WHERE rank <= 20
"""

TOP_WORDS_OVERALL_SQL = """
WITH m AS (
  SELECT ngram, sum(frequency) AS frequency,
         sum(CASE WHEN mean_sentiment IS NOT NULL THEN frequency * CAST(mean_sentiment AS DOUBLE) END)
           / sum(frequency) AS mean_sentiment
  FROM word_tallies GROUP BY ngram
)
SELECT rank, ngram, frequency, mean_sentiment FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY frequency DESC, ngram ASC) AS INTEGER) AS rank
  FROM m WHERE frequency >= 2
) WHERE rank <= 20
"""

WORD_POLARITY_SQL = """
SELECT *, CASE WHEN mean_sentiment >= 0.05 THEN 'positive' WHEN mean_sentiment <= -0.05 THEN 'negative'
               ELSE 'neutral' END AS polarity
FROM (""" + TOP_WORDS_SQL + ")"


def upsert_word_table(spark: SparkSession, data_dir: str, fresh: DataFrame, out_root: str,
                      batch_id: int) -> DataFrame:
    """Merge one batch of fresh word counts into the newest word table as version ``batch_id``.

    The first batch starts from the stored rows, each later one from the
    newest version below its own id. Rerunning a batch id rewrites that version from the same
    inputs, so a batch is applied once.
    """
    from chatterlens.sinks.writers import read_newest_version, write_version

    columns = ["community", "ngram", "frequency", "mean_sentiment"]
    stored = _tallies(spark, data_dir).select(
        "community", "ngram", F.col("frequency").cast("long"), F.col("mean_sentiment").cast("double")
    )
    schema = words.merge_word_rows(stored).schema
    newest = read_newest_version(spark, out_root, schema, before=batch_id)
    merged = words.merge_word_rows((stored if newest is None else newest).unionByName(fresh.select(columns)))
    write_version(merged, out_root, batch_id)
    return read_newest_version(spark, out_root, schema)
