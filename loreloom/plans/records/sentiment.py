"""Pre-label reviews with a bag-of-words naive Bayes classifier.

Training is one aggregation and scoring is one join. Both sum integers, so results do not depend on partitioning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.text import terms
from loreloom.jobs import job
from loreloom.operators.evaluation import repartition_small_scan
from loreloom.plans.records.reviews import review_files
from loreloom.sources.tables import read_table

# Number of feature hashing buckets. This bounds the model size, making it safe to broadcast.
FEATURES = 1 << 20

# Feature selection threshold: the minimum absolute z-score of a feature's label distribution relative to chance.
MIN_EVIDENCE = 1.5

_FIXED_POINT = 1e9


def _extract_features(reviews: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per review and distinct word. A review with no words gets one row with a null feature."""
    words = reviews.select(
        *passthrough_columns,
        F.explode_outer(F.array_distinct(terms("content"))).alias("word")
    )
    feature = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(FEATURES))
    )
    return words.select(*passthrough_columns, feature.alias("feature"))


def train(labeled_reviews: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each informative ``feature`` as its positive-to-negative log-likelihood ratio.

    Assumes uniform class priors. Returns no weights if either class is missing.
    """
    label_counts = alias_columns(
        positive=F.count_if(F.col("label") == "pos"),
        negative=F.count_if(F.col("label") == "neg"),
    )
    total_positive, total_negative = labeled_reviews.select(label_counts).first()
    if not (total_positive and total_negative):
        return labeled_reviews.sparkSession.range(0).select(
            *alias_columns(feature=F.col("id"), weight=F.col("id"))
        )

    positive_rate = total_positive / (total_positive + total_negative)
    positive = F.col("positive")
    negative = F.col("negative")
    z_score = F.abs(positive - (positive + negative) * positive_rate) / F.sqrt(
        (positive + negative) * positive_rate * (1 - positive_rate)
    )
    log_odds = F.log(
        (positive / positive_rate + 2) / (negative / (1 - positive_rate) + 2)
    )
    selected_features = (
        _extract_features(labeled_reviews, "label")
        .groupBy("feature")
        .agg(*label_counts)
        .where(z_score >= MIN_EVIDENCE)
    )
    return selected_features.select(
        "feature", F.rint(log_odds * _FIXED_POINT).cast("long").alias("weight")
    )


def predict(reviews: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each review's positive-class probability and sentiment label from its text alone."""
    weighted_features = _extract_features(reviews, "path").join(
        F.broadcast(weights), "feature", "left"
    )
    log_odds = F.coalesce(F.sum("weight"), F.lit(0)) / _FIXED_POINT
    scored = weighted_features.groupBy("path").agg(
        (1 / (1 + F.exp(-log_odds))).alias("p_positive")
    )
    return scored.withColumn(
        "sentiment",
        F.when(F.col("p_positive") >= 0.5, "Positive").otherwise("Negative"),
    )


@job
def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the labeled training reviews and pre-label all other reviews for annotators."""
    reviews = review_files(read_table(spark, data_dir, "review_files")).where(
        F.col("content").isNotNull()
    )
    is_training = (F.col("split") == "train") & (F.col("label") != "unsup")
    return predict(
        repartition_small_scan(reviews.where(~is_training)),
        train(reviews.where(is_training)),
    )
