"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.exact import exact_duplicates
from chatterlens.llm.infill import fill_in_middle, restored
from chatterlens.llm.katz import katz_scores
from chatterlens.llm.packing import pack_documents
from chatterlens.llm.pieces import decode_documents, encode_documents
from chatterlens.llm.quality import fit_quality_model, quality_verdicts
from chatterlens.llm.runs import periodic_runs
from chatterlens.llm.secrets import BASE_RULES, with_secret_spans
from chatterlens.llm.simhash import near_duplicates
from chatterlens.llm.suffix_array import without_repeated_bytes
from chatterlens.llm.suffix_tree import without_repeated_passages
from chatterlens.llm.urls import judge_urls
from chatterlens.llm.warc import read_archives, write_archives
from chatterlens.sources.tables import table_path
from chatterlens.storage import kept, new_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stands for its text, and the text's SHA-256 without white space."""
    found = exact_duplicates(_table(spark, data_dir, "documents"), lambda text: hashlib.sha256(text).hexdigest())
    return found.withColumnRenamed("description", "text_sha256")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens packed into windows of 1024, with a checksum of each piece in place of its tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(_table(spark, data_dir, "documents"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base statistics and verdict, by limits and by trees learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return quality_verdicts(docs, fit_quality_model(docs, _table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their places, and all places."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = with_secret_spans(_table(spark, data_dir, "documents").select("doc_id", "text"), "found")
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("found", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size and digest, and whose payload it shares."""
    folder = new_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.nullif(F.regexp_extract(column, "urn:page:(-?[0-9]*)", 1), F.lit("")).cast("long")

    found = read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        "record_type",
        page("refers_to").alias("refers_to"),
        F.length("payload").cast("long").alias("bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
    )
    found = kept(found)  # numbers and digests only; both sides of the join below read it
    held = found.where("record_type = 'response'").select(
        F.col("page_id").alias("holder"), F.col("payload_digest").alias("held_digest"), F.col("bytes").alias("held_bytes")
    )
    same = (F.col("refers_to") == F.col("holder")) & (F.col("payload_digest") == F.col("held_digest"))
    return found.join(held.distinct(), same, "left").select(
        "page_id",
        F.coalesce("bytes", "held_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict, by fixed rules and by rules mined from the labels of the documents that URLs name."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?([0-9]{1,18})", 1).try_cast("long")
    poor = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", poor.alias("blocked"))
    return judge_urls(pages, pages.select("url", number.alias("doc_id")).join(labels, "doc_id"))


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and the text decoded from them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_documents(encode_documents(_table(spark, data_dir, "documents"), model), model)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to byte strings of earlier documents, with a digest of the rest."""
    found = without_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of earlier documents, with a digest of the rest."""
    found = without_repeated_passages(_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a backoff model; one document in ten, drawn by its id, is held out from learning."""
    learns = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    found = katz_scores(_table(spark, data_dir, "documents"), learns)
    return found.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in a middle, as digests of the result and of the text restored from it."""
    found = fill_in_middle(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
