"""Sentiment and word analytics over online comments, built on Spark.

The same DataFrame transforms run on tables and on Structured Streaming
sources: decode JSON comments, keep watched communities, score and label
sentiment with a lexicon, clean and tokenize text, and maintain word
totals, per-second and per-minute series and headline figures.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
