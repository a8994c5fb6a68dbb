"""Shared inputs of the jobs: tables, stop words, sentiment model and topics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatterlens.functions.sentiment import SentimentModel
from chatterlens.functions.text import default_stop_words
from chatterlens.sources.tables import Tables
from chatterlens.sources.topics import topic_requests


class JobContext:
    """Inputs of one run over a data folder, built once and shared by its steps."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    @cached_property
    def stop_words(self) -> list[str]:
        return default_stop_words()

    @cached_property
    def sentiment(self) -> SentimentModel:
        return SentimentModel.from_tables(self.tables.lexicon, self.tables.modifiers)

    @property
    def topics(self) -> DataFrame:
        """Watched topics as a one-column table (``topic``)."""
        return topic_requests(self.tables.watch_topics).select("topic")
