"""A sentiment tag classifier trained on the stored comments' tags.

The older scorer's tags label the stored comments; the model learns them
from the body alone. Features come from the lexicon scorer's own reading of
the text: every lexicon word marked with the sign of its valence after
capitals, degree words and negation (hashed, so the feature space is fixed
however large the vocabulary grows), the sums of positive and negative
valences, the lexicon score, and the "!" and "?" counts. A multinomial
logistic regression then learns where the older scorer weighed words
differently. Training is distributed (tree-aggregated gradients). Comments
with even ``created`` train the model; odd ones are held out and predicted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.sentiment import SentimentModel, add_sentiment_score
from chatterlens.plans.context import JobContext
from chatterlens.sources.tables import spread

NUM_FEATURES = 1 << 16
NUMERIC_FEATURES = ["_lexicon", "_positive", "_negative", "_excl", "_quest"]


def _count(body, ch: str):
    return (F.length(body) - F.length(F.replace(body, F.lit(ch), F.lit("")))).cast("double")


def features(comments: DataFrame, sentiment: SentimentModel) -> DataFrame:
    """Body-only inputs of the model."""
    scored = add_sentiment_score(comments, sentiment, out="_lexicon_raw", keep_tokens=True)
    pairs = F.filter(
        F.arrays_zip("token_words", "token_valences"), lambda p: p["token_valences"] != 0
    )
    signed = F.transform(
        pairs,
        lambda p: F.concat(
            F.when(p["token_valences"] > 0, F.lit("+")).otherwise(F.lit("-")), p["token_words"]
        ),
    )
    body = F.coalesce(F.col("body"), F.lit(""))
    return scored.select(
        "*",
        F.coalesce(signed, F.array().cast("array<string>")).alias("_signed"),
        F.coalesce(F.col("_lexicon_raw"), F.lit(0.0)).alias("_lexicon"),
        F.aggregate(F.filter("token_valences", lambda v: v > 0), F.lit(0.0), lambda a, v: a + v).alias("_positive"),
        F.aggregate(F.filter("token_valences", lambda v: v < 0), F.lit(0.0), lambda a, v: a + v).alias("_negative"),
        _count(body, "!").alias("_excl"),
        _count(body, "?").alias("_quest"),
    )


def build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="_signed", outputCol="_tf", numFeatures=NUM_FEATURES),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["_tf"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=80, regParam=0.01,
                               family="multinomial"),
        ]
    )


def train(training: DataFrame, sentiment: SentimentModel) -> tuple[PipelineModel, list[str]]:
    """Fit the model on rows with a ``sentiment_tag`` label; returns it and its labels."""
    indexer = StringIndexer(inputCol="sentiment_tag", outputCol="_label", handleInvalid="skip").fit(training)
    labels = list(indexer.labels)
    labelled = indexer.transform(features(training, sentiment)).persist()
    try:
        model = build_pipeline().fit(labelled)
    finally:
        labelled.unpersist()
    return model, labels


def predict(model: PipelineModel, labels: list[str], comments: DataFrame,
            sentiment: SentimentModel) -> DataFrame:
    scored = model.transform(features(comments, sentiment))
    to_tag = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=labels)
    return to_tag.transform(scored)


def tag_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted tags for the held-out stored comments; the model is saved to ``model_dir``."""
    ctx = JobContext(spark, data_dir)
    usable = spread(ctx.tables.stored_comments).where(
        F.col("body").isNotNull() & F.col("sentiment_tag").isNotNull()
    )
    training = usable.where(F.col("created") % 2 == 0).select("body", "sentiment_tag")
    held_out = usable.where(F.col("created") % 2 != 0).select("id", "body")
    model, labels = train(training, ctx.sentiment)
    if model_dir is None:
        from chatterlens.streaming.jobs import new_run_dir

        model_dir = new_run_dir(spark, "tag_classifier") + "/model"
    model.save(model_dir)
    return predict(model, labels, held_out, ctx.sentiment).select("id", "predicted_tag")
