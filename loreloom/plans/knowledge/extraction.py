"""Extract text from files that have no built-in reader, selecting an extractor by file extension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.paths import extension
from loreloom.functions.text import is_blank
from loreloom.jobs import job
from loreloom.operators.inference import map_with_retries
from loreloom.operators.validation import validate
from loreloom.plans.knowledge.files import (
    FILE_KEY,
    UNSUPPORTED,
    read_latest_files,
    reader_name,
)
from loreloom.plugins import Plugin, resolve
from loreloom.sources.extractors import EXTRACTORS
from loreloom.sources.workspace import Workspace

# Source code, MDX, JSON Lines and files without an extension are read as plain text unless overridden.
DEFAULT_EXTRACTORS = {".py": "text", ".mdx": "text", ".jsonl": "text", "": "text"}
FAILURES = ("no_extractor", "unreadable", "failed", "empty")


def extract_texts(files: DataFrame, extractors: Mapping[str, Plugin]) -> DataFrame:
    """Return one row per unsupported file, with a ``status`` and either its ``text`` or the extractor's ``error``."""
    factories = {
        suffix.lower(): resolve(plugin, EXTRACTORS)
        for suffix, plugin in extractors.items()
    }

    def load_extractors():
        extractor_by_suffix = {
            suffix: factory() for suffix, factory in factories.items()
        }
        return lambda suffix, content: (
            None if content is None else extractor_by_suffix[suffix](content)
        )

    unsupported_files = files.where(reader_name() == UNSUPPORTED).withColumn(
        "ext", extension("path")
    )
    has_extractor = F.col("ext").isin(list(factories))
    inputs = unsupported_files.select(
        *FILE_KEY, "ext", F.when(has_extractor, F.col("content")).alias("content")
    )
    status = (
        F.when(~has_extractor, "no_extractor")
        .when(F.col("content").isNull(), "unreadable")
        .when(F.col("error").isNotNull(), "failed")
        .when(is_blank("result"), "empty")
        .otherwise("ok")
    )
    extracted = map_with_retries(inputs, load_extractors, ["ext", "content"], "string")
    return extracted.select(
        *FILE_KEY, "ext", status.alias("status"), F.col("result").alias("text"), "error"
    )


@job
def other_format_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extractors: dict | None = None
) -> DataFrame:
    """Extract text from files with no built-in reader using per-extension ``extractors``, quarantining failures."""
    workspace = Workspace(spark, output_dir)
    extracted = extract_texts(
        read_latest_files(spark, data_dir), {**DEFAULT_EXTRACTORS, **(extractors or {})}
    )
    texts = workspace.publish("extracted_texts", extracted)
    workspace.quarantine(
        "extraction",
        validate(texts, {name: F.col("status") == name for name in FAILURES}),
        *FILE_KEY
    )
    return texts
