"""Build a labeled corpus from directories of review files and export it for annotation."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.text import lines
from loreloom.jobs import job
from loreloom.operators.joins import lookup
from loreloom.operators.ordering import number_rows
from loreloom.operators.validation import filter_valid, validate, missing
from loreloom.session import run_concurrently
from loreloom.sources.datasets import CSV
from loreloom.sources.folders import scan_text_tree
from loreloom.sources.tables import read_table
from loreloom.sources.workspace import Workspace

# Each review is stored at CORPUS/SPLIT/LABEL/ID_STARS.txt; its URL is on line ID of CORPUS/SPLIT/urls_LABEL.txt.
REVIEW_PATH = r"\A([^/]+)/(train|test)/(pos|neg|unsup)/([0-9]{1,9})_([0-9]{1,9})\.txt\z"
URL_LIST_PATH = r"\A([^/]+)/(train|test)/urls_(pos|neg|unsup)\.txt\z"

# Dataset splits, ordered by uid range.
SPLITS = ("train_labeled", "train_unlabeled", "test_labeled")
SAMPLE_ROWS = 100


def _with_path_parts(files: DataFrame, pattern: str, *column_names: str) -> DataFrame:
    path_columns = {
        name: F.regexp_extract("path", pattern, group)
        for group, name in enumerate(column_names, start=1)
    }
    return files.where(F.col("path").rlike(pattern)).withColumns(path_columns)


def review_files(files: DataFrame) -> DataFrame:
    """Filter to review files and extract ``corpus``, ``split``, ``label``, ``id`` and ``stars`` from each path."""
    return _with_path_parts(
        files, REVIEW_PATH, "corpus", "split", "label", "id", "stars"
    )


def validate_reviews(files: DataFrame) -> DataFrame:
    """Join each review to its ``url`` and flag rows with missing content or URL."""
    join_keys = ["corpus", "split", "label"]
    url_lists = _with_path_parts(files, URL_LIST_PATH, *join_keys)
    urls = url_lists.select(
        *join_keys, F.posexplode(lines("content")).alias("line", "url")
    )
    reviews = review_files(files).withColumn("line", F.col("id").try_cast("int"))
    return validate(
        lookup(reviews, urls, [*join_keys, "line"], "left"), missing("content", "url")
    )


def _split_number() -> Column:
    return (
        F.when(F.col("sentiment") == "", 1)
        .when(F.col("type") == "Train", 0)
        .otherwise(2)
    )


def assign_corpus_uids(reviews: DataFrame, seed: int = 0) -> DataFrame:
    """Return the corpus with a sequential ``uid``, ordered by split and then by a hash of ``seed`` and path."""
    label = F.col("label")
    corpus = reviews.select(
        "id",
        *alias_columns(
            stars=F.col("stars").cast("int"),
            review=F.col("content"),
            sentiment=F.when(label == "pos", "Positive")
            .when(label == "neg", "Negative")
            .otherwise(""),
            type=F.when(F.col("split") == "train", "Train").otherwise("Test"),
            filename=F.col("path"),
        ),
        "url",
    )
    shuffled = number_rows(
        corpus,
        [_split_number(), F.xxhash64(F.lit(seed), "filename"), "filename"],
        "uid",
    )
    return shuffled.select("uid", *corpus.columns)


def _publish_corpus(files: DataFrame, workspace: Workspace, seed: int) -> DataFrame:
    corpus = assign_corpus_uids(
        workspace.quarantine("reviews", validate_reviews(files), "path"), seed
    )
    workspace.dataset("reviews/all", CSV).write(corpus)
    return corpus


@job
def review_corpus_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Build a labeled, shuffled corpus from review files and their line-indexed URL lists, and write it as CSV."""
    return _publish_corpus(
        read_table(spark, data_dir, "review_files"), Workspace(spark, output_dir), seed
    )


@job
def collect_reviews(
    spark: SparkSession, input_folder: str, output_dir: str, *, seed: int = 0
) -> DataFrame:
    """Build the review corpus from a filesystem directory with one subdirectory per corpus."""
    return _publish_corpus(
        scan_text_tree(spark, input_folder), Workspace(spark, output_dir), seed
    )


def export_splits(corpus: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the corpus, its splits and each split's first rows as CSV, and return statistics on the written data."""

    def export(name: str, df: DataFrame, is_sample: bool) -> DataFrame:
        published = workspace.publish(f"reviews/{name}", df, CSV)
        char_count = (
            F.lit(None).cast("long")
            if is_sample
            else F.coalesce(F.sum(F.length("review")), F.lit(0))
        )
        return published.agg(
            *alias_columns(
                output_name=F.lit(name),
                row_count=F.count("*"),
                first_uid=F.min("uid"),
                last_uid=F.max("uid"),
                review_chars=char_count,
            )
        )

    export_tasks = [partial(export, "all", corpus, False)]
    for split_index, name in enumerate(SPLITS):
        split = corpus.where(_split_number() == split_index)
        export_tasks.append(partial(export, name, split, False))
        export_tasks.append(
            partial(
                export,
                f"{name}_{SAMPLE_ROWS}",
                split.orderBy("uid").limit(SAMPLE_ROWS),
                True,
            )
        )
    return reduce(DataFrame.union, run_concurrently(workspace.spark, *export_tasks))


@job
def review_split_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Export the review corpus as CSV splits for annotators, each with a sample of its first 100 rows."""
    corpus = assign_corpus_uids(
        filter_valid(validate_reviews(read_table(spark, data_dir, "review_files"))),
        seed,
    )
    return export_splits(corpus, Workspace(spark, output_dir))
