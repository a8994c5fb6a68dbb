"""Payload decoding, projection, topics and publishing on rows built here."""

from pyspark.sql import functions as F

from chatterlens.sources import messages as msg
from chatterlens.sources.dumps import encode_payload, flatten_raw
from chatterlens.sources.topics import topic_requests

# Made-up payloads for the decoding rules, including broken ones.
PAYLOADS = [
    ('{"id":"c1","author":"ann","body":"good","score":1,"created":1704113998,"community":"alpha","flair":null}',
     ("c1", "ann", "good", 1, 1704113998, "alpha", None)),
    ('{"id":"c2","community":"alpha","extra":1}', ("c2", None, None, None, None, "alpha", None)),
    ('{"id":"c3","score":"oops","community":"alpha"}', ("c3", None, None, None, None, "alpha", None)),
    ('{"id":"c4","score":2147483648,"created":2147483648,"community":"alpha"}',
     ("c4", None, None, None, 2147483648, "alpha", None)),
    ('{"id":"c5","created":1749168110.5,"body":"caf\\u00e9 \\ud83e\\udd14","community":"Alpha"}',
     ("c5", None, "café 🤔", None, None, "Alpha", None)),
    ('{bad', (None,) * 7),
    ('ping', (None,) * 7),
    ('', (None,) * 7),
    (None, (None,) * 7),
    ('[{"id":"x"}]', (None,) * 7),
]


def _messages(spark):
    rows = [(i, None if p is None else bytearray(p.encode("utf-8"))) for i, (p, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "offset long, value binary").withColumn(
        "partition", F.lit(0)
    ).withColumn("timestamp", F.lit(None).cast("timestamp"))


def test_decode_nulls_only_mistyped_fields(spark):
    got = {
        r["offset"]: tuple(r[c] for c in ("id", "author", "body", "score", "created", "community", "flair"))
        for r in msg.decode_messages(_messages(spark)).collect()
    }
    for i, (_, expected) in enumerate(PAYLOADS):
        assert got[i] == expected, (i, got[i])


def test_undecodable_messages_keep_position(spark):
    bad = {r["offset"]: r["payload"] for r in msg.undecodable_messages(_messages(spark)).collect()}
    assert set(bad) == {5, 6, 7, 8, 9}
    assert bad[5] == "{bad" and bad[8] is None


def test_topic_filter_is_exact(spark):
    decoded = msg.decode_messages(_messages(spark))
    topics = spark.createDataFrame([("alpha",)], "topic string")
    kept = sorted(r["offset"] for r in msg.keep_topics(decoded, topics).collect())
    assert kept == [0, 1, 2, 3]


def test_publish_round_trip(spark):
    decoded = msg.decode_messages(_messages(spark)).where(F.col("id").isNotNull())
    published = decoded.select("offset", encode_payload().alias("payload"))
    again = msg.decode_messages(
        published.select("offset", F.col("payload").cast("binary").alias("value")), keep=("offset",)
    )
    left = sorted(tuple(r) for r in decoded.drop("partition").select("offset", *msg.COMMENT_FIELDS).collect())
    right = sorted(tuple(r) for r in again.collect())
    assert left == right
    assert '"flair":null' in published.where("offset = 0").first()["payload"]


def test_flatten_raw(spark):
    dumps = spark.createDataFrame(
        [("a", None, "x", 3, 1749205144.9, ("Brightwater",), None),
         ("b", ("bob",), None, None, -1.5, ("ÉCOLE ",), (None,))],
        "id string, author struct<name:string>, body string, score int, created double, "
        "community struct<display_name:string>, submission struct<link_flair_text:string>",
    )
    got = sorted(tuple(r) for r in flatten_raw(dumps).collect())
    assert got == [("a", None, "x", 3, 1749205144, "brightwater", None),
                   ("b", "bob", None, None, -1, "école ", None)]


def test_topic_requests(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 6, 6)
    raw = spark.createDataFrame(
        [(t0, "brightwater"), (t0 + dt.timedelta(hours=1), " Brightwater"), (t0, "BRIGHTWATER\n"),
         (t0, ""), (t0, "   "), (t0, "r/quietharbor"), (t0, "\tsaltmeadow ")],
        "requested_at timestamp, topic string",
    )
    got = {r["topic"]: r["requests"] for r in topic_requests(raw).collect()}
    assert got == {"brightwater": 3, "r/quietharbor": 1, "saltmeadow": 1}
