"""Direct file access from executor tasks, for cases that Spark's readers and writers do not cover."""

from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from loreloom.sources.datasets import hadoop_path


def task_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using the session, so every task refers to the same location."""
    return hadoop_path(spark, path)[1].toUri().toASCIIString()


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for ``uri`` and the path within it."""
    return FileSystem.from_uri(quote(uri, punctuation).replace("s3a://", "s3://", 1))
