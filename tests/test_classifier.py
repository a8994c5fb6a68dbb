"""The tag classifier against held-out stored tags."""

from pyspark.sql import functions as F

from chatterlens.plans import classifier


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predicted = classifier.tag_classifier(spark, data_dir)
    stored = spark.read.parquet(f"{data_dir}/stored_comments.parquet").where(
        F.col("body").isNotNull() & F.col("sentiment_tag").isNotNull() & (F.col("created") % 2 != 0)
    )
    joined = stored.join(predicted, "id")
    n = stored.count()
    assert joined.count() == n
    hits = joined.where(F.col("predicted_tag") == F.col("sentiment_tag")).count()
    majority = stored.groupBy("sentiment_tag").count().agg(F.max("count")).first()[0]
    accuracy, base = hits / n, majority / n
    assert accuracy >= 0.75 and accuracy >= base + 0.15, (accuracy, base)
