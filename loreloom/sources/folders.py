"""Read directories of files into the same schemas as the raw tables, so every job can run on either source.

Spark's built-in file sources skip empty files and names that start with '.' or '_', such as ``_index.md``. To include
every file, this module lists directories breadth-first and reads the files directly in executor tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import ColumnOrName, alias_columns
from loreloom.functions.paths import extension
from loreloom.functions.text import decode_replacing
from loreloom.operators.evaluation import hide_size_estimate
from loreloom.operators.inference import map_with_retries
from loreloom.plugins import Plugin, resolve
from loreloom.session import materialize, configure_session
from loreloom.sources.datasets import hadoop_path
from loreloom.sources.task_files import open_file_system

PAGED_SUFFIXES = (".pdf", ".docx")
DEFAULT_READER = "loreloom.sources.extractors:page_reader"

_LISTING_SCHEMA = (
    "path string, is_folder boolean, modified_at timestamp_ntz, size_bytes bigint"
)
_PAGES_SCHEMA = (
    "struct<page_texts: array<string>, "
    "pdf_info: struct<title: string, author: string, subject: string, keywords: string>>"
)

# Target entries and bytes per task, target bytes per Arrow batch, and the size limit of a single binary value.
_TASK_ENTRIES = 1000
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_MAX_FILE_BYTES = (1 << 31) - (16 << 20)


def is_hidden_from_spark(path: ColumnOrName) -> Column:
    """Check whether Spark's built-in file sources skip this relative path. Partition directories are not hidden."""
    return F.rlike(
        path, F.lit(r"(?:\A|/)(?:\.|_(?![^/]*=|(?:common_)?metadata[^/]*/))")
    )


def _list_entries(
    root_uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each directory. A file path yields its own entry."""
    file_system, root = open_file_system(root_uri)
    prefix = root.rstrip("/") + "/"
    for batch in batches:
        for info in file_system.get_file_info(
            [(prefix + path).rstrip("/") for path in batch["path"].to_pylist()]
        ):
            entries = [
                {
                    "path": entry.path.removeprefix(prefix),
                    "is_folder": entry.type == FileType.Directory,
                    "modified_at": (entry.mtime_ns or 0) // 1000,
                    "size_bytes": entry.size or 0,
                }
                for entry in (
                    [info]
                    if info.is_file
                    else file_system.get_file_info(FileSelector(info.path))
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def _read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(root_uri)

    def read_file(file: dict) -> dict:
        if file["size_bytes"] > _MAX_FILE_BYTES:
            return {"error": "too large to be read as one document"}
        try:
            with file_system.open_input_file(
                f"{root.rstrip('/')}/{file['path']}"
            ) as stream:
                return {"content": stream.read()}
        except OSError as exc:
            return {"error": f"{type(exc).__name__}: {exc}"}

    for batch in batches:
        schema = pa.schema(
            [*batch.schema, ("content", pa.binary()), ("error", pa.string())]
        )
        rows, buffered_bytes = [], 0
        for file in batch.to_pylist():
            rows.append(file | read_file(file))
            if (buffered_bytes := buffered_bytes + file["size_bytes"]) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class Folder:
    """A file source for the directory tree or single file at ``location``. ``name`` defaults to the directory name."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        file_system, path = hadoop_path(configure_session(spark), str(location))
        if not file_system.exists(path):
            raise FileNotFoundError(f"no such file or folder: {location}")
        is_file = file_system.getFileStatus(path).isFile()
        root, self.start = (path.getParent(), path.getName()) if is_file else (path, "")
        self.spark = spark
        self.uri = root.toUri().toASCIIString()
        self.name = name or root.getName()

    def list(self, suffix: str = "") -> DataFrame:
        """List files ending in ``suffix`` (case-insensitive). ``file_id`` changes with modification time or size."""
        list_level = partial(
            _list_entries,
            self.uri,
            to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA)),
        )
        dirs = self.spark.range(1).select(F.lit(self.start).alias("path"))
        dir_count = 1
        levels = []
        while dir_count:
            levels.append(
                materialize(
                    self._dealt(dirs, dir_count, 0).mapInArrow(
                        list_level, _LISTING_SCHEMA
                    )
                )
            )
            dirs = levels[-1].where("is_folder")
            dir_count = dirs.count()
        entries = hide_size_estimate(reduce(DataFrame.union, levels))
        files = entries.where(
            ~F.col("is_folder") & F.lower("path").endswith(suffix.lower())
        )
        cols = ["path", "modified_at", "size_bytes"]
        return files.select(
            *alias_columns(
                file_id=F.xxhash64(F.lit(self.uri), *cols), folder=F.lit(self.name)
            ),
            *cols,
        )

    def read(
        self, listing: DataFrame, reader: Plugin | None = DEFAULT_READER
    ) -> DataFrame:
        """Read the files in ``listing`` into the ``kb_files`` schema, plus an ``error`` column for unreadable files.

        The ``reader`` plugin extracts ``page_texts`` from PDF and Word files.
        """
        file_count, total_bytes = listing.agg(
            F.count("*"), F.zeroifnull(F.sum("size_bytes"))
        ).first()
        schema = StructType(
            [*listing.schema, *StructType.fromDDL("content binary, error string")]
        )
        files = self._dealt(listing, file_count, total_bytes).mapInArrow(
            partial(_read_files, self.uri), schema
        )
        if reader is None:
            parsed = files.withColumn("result", F.lit(None).cast(_PAGES_SCHEMA))
        else:
            paged_content = F.when(
                extension("path").isin(*PAGED_SUFFIXES), F.col("content")
            )
            reader_input = files.withColumns(
                {"suffix": extension("path"), "paged": paged_content}
            )
            reader_input = reader_input.withColumnRenamed("error", "unread")
            parsed = map_with_retries(
                reader_input, resolve(reader), ["suffix", "paged"], _PAGES_SCHEMA
            )
            parsed = parsed.withColumn("error", F.coalesce("unread", "error"))
        http_columns = alias_columns(
            url=F.lit(None).cast("string"), http_status=F.lit(None).cast("int")
        )
        return parsed.select(
            *listing.columns, "content", "result.*", *http_columns, "error"
        )

    def _dealt(self, entries: DataFrame, count: int, total_bytes: int) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        return entries.repartition(
            max(
                1,
                min(
                    count,
                    max(cores, count // _TASK_ENTRIES, total_bytes // _TASK_BYTES),
                ),
            )
        )


def scan_folder(
    spark: SparkSession,
    location: str,
    collection: str | None = None,
    *,
    suffix: str = "",
    reader: Plugin = DEFAULT_READER,
) -> DataFrame:
    """Read ``location`` as a ``Folder`` named ``collection``. If ``suffix`` is set, only matching files are opened."""
    folder = Folder(spark, location, collection)
    return folder.read(
        folder.list(suffix), reader if suffix.lower() in ("", *PAGED_SUFFIXES) else None
    )


def scan_text_tree(spark: SparkSession, location: str) -> DataFrame:
    """Return the relative ``path`` and decoded ``content`` of every .txt file under ``location``."""
    return scan_folder(spark, location, suffix=".txt").select(
        "path", decode_replacing("content").alias("content")
    )
