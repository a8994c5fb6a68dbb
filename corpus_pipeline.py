"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept, and all but the last return documents with the same columns.
Between steps the documents are written as Parquet, so a lost executor costs
at most one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chatterlens.llm.exact import distinct_documents
from chatterlens.llm.packing import pack_documents
from chatterlens.llm.quality import fit_quality_model, keep_good_documents
from chatterlens.llm.secrets import mask_secrets
from chatterlens.llm.simhash import one_per_group
from chatterlens.sources.tables import table_path
from chatterlens.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the fixed limits or that the trees, learned from the labels, reject."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return keep_good_documents(docs, fit_quality_model(docs, labels))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("secret scans", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
