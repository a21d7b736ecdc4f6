"""Clean and sample training labels for models and rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping labels other than 0 or 1 and ids with conflicting labels."""
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    return bounds.where(F.col("label") == F.col("highest")).drop("highest")


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids with valid labels, sampled by hash."""
    sampled_labels = (
        clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
