"""Schemas of the comment data, declared once."""

from pyspark.sql import types as T

# The seven fields of one comment, in payload order.
COMMENT_FIELDS = ["id", "author", "body", "score", "created", "community", "flair"]

COMMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("created", T.LongType()),
        T.StructField("community", T.StringType()),
        T.StructField("flair", T.StringType()),
    ]
)

# The envelope a Kafka source returns, also used by message folders.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", T.BinaryType()),
                    ]
                )
            ),
        ),
    ]
)

SCORED_COMMENT_COLUMNS = COMMENT_FIELDS + ["timestamp", "sentiment_score", "sentiment_tag"]

WORD_TABLE_COLUMNS = ["community", "ngram", "frequency", "mean_sentiment"]

# The stored comments table keeps created as a 32-bit int and the score as float.
STORED_COMMENTS_DDL = (
    "id string, author string, body string, score int, created int, "
    "timestamp timestamp, community string, sentiment_score float, "
    "sentiment_tag string, flair string, cleaned_body array<string>, "
    "ng2_body array<string>"
)
