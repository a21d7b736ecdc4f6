"""Build packed training sequences from raw documents: filter by quality and toxicity, deduplicate, then pack.

Each stage takes ``(spark, docs, sf_dir)``. The classifiers are trained on the ``documents`` and ``labels`` tables in
``sf_dir`` and score ``docs``. All stages except the last only filter ``docs``, preserving any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from loreloom.llm import queries
from loreloom.llm.jaccard import drop_near_duplicates
from loreloom.session import new_shared_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, including null and blank ones."""
    return docs.where(queries.quality_score(spark, sf_dir) >= queries.MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is classified as toxic. Null and blank documents are kept."""
    return docs.where(queries.toxicity_score(spark, sf_dir) < queries.TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group. Repeated rows are also deduplicated."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the manifest that assigns every document chunk to a training sequence."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    staging_dir = new_shared_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
