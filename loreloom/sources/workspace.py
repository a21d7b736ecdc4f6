"""A job's output directory, containing its results, reports, quarantined rows and persistent tables."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loreloom.functions.core import ColumnOrName
from loreloom.operators.validation import REASONS, filter_valid, rejected
from loreloom.session import new_shared_folder
from loreloom.sources.datasets import (
    PARQUET,
    BucketedTable,
    Dataset,
    Format,
    KeyedTable,
    Version,
    hadoop_path,
)
from loreloom.sources.task_files import open_file_system, task_uri


class Workspace:
    """Named datasets under a root directory that jobs may share. The root defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def dataset(self, name: str, file_format: Format = PARQUET) -> Dataset:
        """Return the versioned dataset ``name``."""
        return Dataset(self.spark, self.path(name), file_format)

    def table(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
        bucketed: bool = False,
    ) -> KeyedTable:
        """Return the keyed table ``name``, which persists across runs."""
        return (BucketedTable if bucketed else KeyedTable)(
            self.spark, self.path(name), schema, key, order
        )

    def publish(
        self, name: str, df: DataFrame, file_format: Format = PARQUET
    ) -> DataFrame:
        """Overwrite the dataset ``name`` with ``df`` and read it back to avoid recomputation."""
        dataset = self.dataset(name, file_format)
        dataset.write(df)
        return dataset.read(df.schema)

    def quarantine(self, name: str, validated_df: DataFrame, *key: str) -> DataFrame:
        """Write each rejected row's key, reasons and any ``error`` to ``quarantine/name`` and return the valid rows."""
        error_columns = {"error"} & set(validated_df.columns) - set(key)
        self.dataset(f"quarantine/{name}").write(
            rejected(validated_df).select(*key, REASONS, *error_columns)
        )
        return filter_valid(validated_df)

    def publish_files(
        self,
        name: str,
        df: DataFrame,
        file_name: Column,
        text: ColumnOrName,
        order: ColumnOrName | None = None,
    ) -> Version:
        """Overwrite the dataset ``name`` with one UTF-8 file per row, named by a unique ``file_name``.

        If ``order`` is set, rows with the same file name are streamed into one file in that order. Tasks write the
        files directly, because a partitioned write cannot control file names and would commit by moving one directory
        per file from a single process.
        """
        files = df.select(file_name, text, F.lit(0) if order is None else order).toDF(
            "name", "text", "order"
        )
        if order is not None:
            files = files.repartition("name").sortWithinPartitions("name", "order")

        def write(folder: str) -> None:
            file_system, path = hadoop_path(self.spark, folder)
            file_system.mkdirs(path)
            uri = task_uri(self.spark, folder)
            files.mapInArrow(
                lambda batches: _write_files(uri, batches), "files long"
            ).write.save(format="noop", mode="append")

        return self.dataset(name).publish(write)


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically via a temporary path, so retried or speculative tasks are idempotent."""
    file_system, folder = open_file_system(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    rows = (
        row
        for batch in batches
        for row in zip(batch["name"].to_pylist(), batch["text"].to_pylist())
    )
    file_count = 0
    for file_count, (name, file_rows) in enumerate(groupby(rows, itemgetter(0)), 1):
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(text.encode() for _, text in file_rows)
        file_system.move(temp_path, f"{folder}/{quote(name, safe='')}")
    yield pa.record_batch({"files": [file_count]})
