"""The newest half hour kept by a running stream, against the batch series over the same comments."""

import random

from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from chatterlens.operators import serving
from chatterlens.storage import new_folder
from chatterlens.streaming import recent

SCHEMA = "id string, created long, community string, sentiment_score double, sentiment_tag string"


def test_recent_series_follow_the_stream(spark):
    rng = random.Random(6)
    root = new_folder(spark, "test_recent")
    rows = []
    for k in range(4000):  # ten hours in order, with a quiet community and a busy one
        score = rng.choice([None, -0.5, 0.0, 0.25])
        tag = None if score is None else serving.TAGS[(score < 0.05) + (score < -0.05)]
        community = "quiet" if k < 500 and k % 3 == 0 else rng.choice(["busy", "busy", "b", None])
        rows.append((f"i{k}", 9 * k + rng.randint(0, 60), community, score, tag))
    empty = spark.createDataFrame([], SCHEMA).withColumn("timestamp", F.timestamp_seconds("created"))
    series, sizes = recent.RecentSeries(spark, root), []
    for part in range(4):
        new = rows[1000 * part : 1000 * (part + 1)]
        again = new + rng.sample(new, 50)  # some are sent twice
        frame = spark.createDataFrame(again, SCHEMA).withColumn("timestamp", F.timestamp_seconds("created"))
        frame.coalesce(1).write.mode("append").parquet(f"{root}/comments")
        stream = spark.readStream.schema(empty.schema).parquet(f"{root}/comments")
        query = series.start(stream, {"availableNow": True}, "10 minutes")
        query.awaitTermination()
        sizes.append(sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]))
        so_far = spark.createDataFrame(rows[: 1000 * (part + 1)], SCHEMA)
        for found, whole, seconds in (
            (series.seconds(), serving.sentiment_per_second(so_far), 31),
            (series.minutes(), serving.tags_per_minute(so_far), 30.5 * 60),
        ):
            expected = serving.keep_recent(whole, seconds)
            assert_same_rows(spark_rows(found, expected.columns), spark_rows(expected, expected.columns))
    assert max(sizes) < 600  # of 4000 comments: state goes with the delay allowed
    assert series.shown.latest().count() < 1500
