"""Helpers for building small test tables and comparing rows."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.sources.tables import TABLES
from loreloom.sources.workspace import Workspace

DEFAULT_TIMESTAMP = datetime(2025, 3, 15, 12)

# Defaults for non-nullable columns that a test does not set.
COLUMN_DEFAULTS = {
    **dict.fromkeys(
        [
            "modified_at",
            "written_at",
            "asked_at",
            "fetched_at",
            "submitted_at",
            "received_at",
        ],
        DEFAULT_TIMESTAMP,
    ),
    **dict.fromkeys(
        ["requested_at", "file_modified_at", "started_at"], DEFAULT_TIMESTAMP
    ),
    **dict(
        folder="made_up",
        collection_name="made_up",
        host="made-up.example",
        function_name="render",
        size_bytes=1,
    ),
    **dict(
        http_status=200,
        kind="video",
        path="clip.mp4",
        track="asr",
        frame_path="samples/1.png",
        line_no=1,
    ),
    **dict(
        start_s=0.0,
        end_s=1.0,
        t0=0.0,
        t1=1.0,
        failed=False,
        wall_s=1.0,
        file_name="api_20250315_0.log",
    ),
}


class LazyTables:
    """Lazily load and cache a folder's Parquet tables as lists of dicts."""

    def __init__(self, folder):
        self.folder, self.loaded = str(folder), {}

    def __getitem__(self, name: str) -> list[dict]:
        if name not in self.loaded:
            self.loaded[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self.loaded[name]


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a Spark DDL schema. Requires an active SparkSession."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def append_raw_rows(folder, name: str, rows) -> str:
    """Append ``rows`` to a raw table as a new Parquet part file and return the tables' root folder."""
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = make_arrow_table(
        TABLES[name].schema, [COLUMN_DEFAULTS | row for row in rows]
    )
    pq.write_table(
        table, table_folder / f"part-{len(list(table_folder.iterdir())):04}.parquet"
    )
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate_expression(
    spark: SparkSession, column_fn, values, value_type: str = "string"
) -> list:
    """Apply ``column_fn`` to a column of ``values`` and return the results as a list."""
    df = make_dataframe(spark, f"value {value_type}", [(value,) for value in values])
    return (
        df.select(column_fn(df["value"]).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def published(spark: SparkSession, root, name: str) -> list[dict]:
    return collect_rows(Workspace(spark, root).dataset(name).read())


def list_published_files(spark: SparkSession, root, name: str) -> list[Path]:
    """Return the data files of a dataset's current version, sorted by path."""
    folder = Path(Workspace(spark, root).dataset(name).current[-1].path)
    return sorted(path for path in folder.rglob("[!._]*") if path.is_file())


def _values_match(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets on the columns in ``expected``, allowing for floating-point error."""
    actual, expected = list(actual), list(expected)
    columns = list(expected[0]) if expected else []
    sort_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float | list | dict) for row in actual)
    ]

    def project_and_sort(rows):
        projected = [{name: row[name] for name in columns} for row in rows]
        return sorted(
            projected, key=lambda row: [repr(row[name]) for name in sort_columns]
        )

    for actual_row, expected_row in zip(
        project_and_sort(actual), project_and_sort(expected)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"in {str(expected_row)[:150]}: found, wanted = {str(mismatches)[:900]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"
