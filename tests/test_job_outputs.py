"""Tests for job side outputs, columns whose exact values are unspecified, and rerun behavior."""

import csv
import json
import re
from bisect import bisect_left

import numpy as np
import pytest
from loreloom.plans.services.cache import cached_render_job
from tests.models import records
from tests.models.basics import distinct, words
from tests.support import append_raw_rows, published


def read_csv_rows(paths) -> list[dict]:
    return [
        row
        for path in paths
        for row in csv.DictReader(re.split("(?<=\n)", path.read_bytes().decode()))
    ]


def read_jsonl_rows(paths) -> list[dict]:
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def test_cache_persists_across_runs_and_excludes_empty_outputs(spark, tmp_path):
    first_batch = [
        dict(call_id=1, args='{"a": 1}', out_bytes=5),
        dict(call_id=2, args='{"a": 2}', out_bytes=0),
    ]
    second_batch = [
        dict(call_id=3, args='{"a":1}', failed=True),
        dict(call_id=4, args='{"a": 2}', out_bytes=5),
    ]
    cached_render_job(
        spark,
        append_raw_rows(tmp_path / "a", "service_calls", first_batch),
        tmp_path / "out",
    )
    result_df = cached_render_job(
        spark,
        append_raw_rows(tmp_path / "b", "service_calls", second_batch),
        tmp_path / "out",
    )
    assert sorted(map(tuple, result_df.drop("call_hash").collect())) == [
        (3, "hit", 1),
        (4, "stored", 4),
    ]
    assert sorted(
        entry["stored_by"] for entry in published(spark, tmp_path / "out", "call_cache")
    ) == [1, 4]
