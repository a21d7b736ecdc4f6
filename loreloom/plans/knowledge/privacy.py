"""Detect secrets and PII in documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.sensitive import matched_kinds
from loreloom.jobs import job
from loreloom.operators.evaluation import repartition_small_scan, with_computed
from loreloom.sources.tables import read_table


def find_sensitive_rows(df: DataFrame, extra_terms: list | None = None) -> DataFrame:
    """Return rows whose ``text`` contains sensitive data, with the matched categories in ``kinds``."""
    kinds = matched_kinds(
        "text", extra_terms=F.lit(list(extra_terms)) if extra_terms else None
    )
    return with_computed(df, kinds=kinds).where(F.size("kinds") > 0)


@job
def sensitive_scan(
    spark: SparkSession, data_dir: str, *, extra_terms: list | None = None
) -> DataFrame:
    """Report the kinds of secrets and PII found in each document. ``extra_terms`` are matched literally."""
    return find_sensitive_rows(
        repartition_small_scan(read_table(spark, data_dir, "documents")), extra_terms
    ).select("doc_id", "kinds")
