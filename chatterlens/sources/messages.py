"""The comment message stream: subscribing, decoding and projecting payloads.

Messages arrive in the envelope a Kafka source returns. The payload is one
UTF-8 JSON comment. Decoding goes through Spark's variant type so that a
mistyped field (a quoted number, a fraction, an out-of-range integer) nulls
only that field while the others keep their values; a payload that is not a
JSON object nulls all seven fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.timefns import event_time
from chatterlens.schemas import COMMENT_FIELDS, ENVELOPE

# JSON type each decoded field must have, and the Spark type it becomes.
_FIELD_TYPES = {
    "id": ("STRING", "string"),
    "author": ("STRING", "string"),
    "body": ("STRING", "string"),
    "score": ("BIGINT", "int"),
    "created": ("BIGINT", "bigint"),
    "community": ("STRING", "string"),
    "flair": ("STRING", "string"),
}


def kafka_message_stream(
    spark: SparkSession,
    servers: str,
    topic: str = "comments",
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the message topic with headers, tolerating offsets lost to retention.

    A query without a checkpoint starts at the latest offsets and sees only
    new messages. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def file_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay envelope rows stored as Parquet files in a message folder, as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def parse_payload(value: Column) -> Column:
    """The payload as the only element of a parsed array; null unless it is one JSON value and nothing more.

    Spark's parser ignores what follows a complete value. Inside an array such
    text is an error or a second element, unless it begins with a bracket;
    inside an object a bracket is an error too.
    """
    text = value.cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone & (~text.contains("]") | named.isNotNull()), listed)


def _field(payload: Column, name: str) -> Column:
    json_type, spark_type = _FIELD_TYPES[name]
    path = f"$[0].{name}"
    value = F.try_variant_get(payload, path, "variant")
    return F.when(
        F.schema_of_variant(value) == json_type, F.try_variant_get(payload, path, spark_type)
    ).alias(name)


def decoded_fields(value: Column | str = "value") -> list[Column]:
    """The seven comment fields decoded from a binary or string JSON payload."""
    v = F.col(value) if isinstance(value, str) else value
    parsed = parse_payload(v)
    return [_field(parsed, name) for name in COMMENT_FIELDS]


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Envelope rows to ``keep`` columns plus the seven decoded comment fields.

    The fields come out of a one-row ``inline`` generator over the parsed
    payload. Filters on decoded fields (non-null keys, topics) then stay above
    the parse instead of being pushed below it with the parse copied into
    each predicate, so every payload is parsed exactly once.
    """
    parsed = messages.select(*keep, parse_payload(F.col("value")).alias("_p"))
    fields = F.struct(*[_field(F.col("_p"), n) for n in COMMENT_FIELDS])
    return parsed.select(*keep, F.inline(F.array(fields)))


def project_comment(messages: DataFrame) -> DataFrame:
    """Only the seven decoded fields; the envelope is dropped."""
    return decode_messages(messages, keep=())


def keep_topics(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """Rows whose community equals a watched topic exactly (case and spaces matter).

    ``topics`` is a one-column (``topic``) table of distinct topics; it is
    joined as a left semi join, which Spark broadcasts when its size allows.
    """
    return comments.join(
        topics.select(F.col("topic").alias("community")).distinct(), "community", "left_semi"
    ).select(*comments.columns)


def with_event_time(comments: DataFrame) -> DataFrame:
    return comments.withColumn("timestamp", event_time("created"))


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object or has no usable id."""
    parsed = messages.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value"),
        parse_payload(F.col("value")).alias("_p"),
    )
    bad = parsed.where(_field(F.col("_p"), "id").isNull())
    return bad.select(
        "partition",
        "offset",
        "timestamp",
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )
