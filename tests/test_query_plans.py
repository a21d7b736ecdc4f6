"""Tests for physical plan properties that only matter at scale, and for running jobs on empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from loreloom.jobs import all_jobs
from loreloom.sources.tables import TABLES
from tests.support import append_raw_rows


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each hash-partitioned shuffle in the plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )


def test_every_job_accepts_empty_tables(spark, tmp_path):
    def count_output_rows(name: str) -> int | str:
        try:
            return len(jobs[name](spark, str(tmp_path)).collect())
        except Exception as exc:
            return repr(exc)

    for table in TABLES:
        append_raw_rows(tmp_path, table, [])
    jobs = {
        name: job
        for name, job in all_jobs().items()
        if "data_dir" in inspect.signature(job).parameters
    }
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(jobs, pool.map(count_output_rows, jobs)))
    assert {name: count for name, count in row_counts.items() if count} == {
        "review_split_export": 7
    }
