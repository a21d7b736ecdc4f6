"""Versioned datasets with atomic commits, so readers never see a partial write.

Each write goes to a new, numbered subdirectory. It is committed by creating an empty marker file of the same name
under ``_published``, which is atomic on every file system. Nothing is renamed, overwritten or deleted, so a failed
job leaves the previous version intact. Each dataset supports one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loreloom.operators.joins import lookup
from loreloom.operators.ordering import latest_per_key

logger = logging.getLogger(__name__)

_MARKER_DIR = "_published"
_BUCKET = "_bucket"
_VERSION_NAME = re.compile(r"v(\d+)-from(\d+)-[0-9a-f]+(?:-(.+))?")


class EmptyOutputError(ValueError):
    """Raised when an output that must have rows is empty. The previous version remains current."""


@dataclass(frozen=True)
class Format:
    """A Spark file format and the options needed for a lossless round trip."""

    name: str
    options: dict[str, str] = field(default_factory=dict)


PARQUET = Format("parquet")
JSON_LINES = Format("json")
TEXT = Format("text")
CSV = Format(
    "csv",
    {
        "header": "true",
        "escape": '"',
        # If unset, this defaults to NUL, which would then be dropped from values containing a quote.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


@dataclass(frozen=True, order=True)
class Version:
    """A committed write that supersedes the versions from ``first`` up to its own ``number``."""

    number: int
    first: int
    path: str
    label: str | None


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


class Dataset:
    """A directory of committed versions.

    Commit markers are grouped into pages of ``PAGE`` versions. ``history`` loads only the last two pages and those
    containing a current version, so opening a dataset does not slow down as streaming micro-batches accumulate.
    """

    PAGE = 500

    def __init__(self, spark: SparkSession, root: str, file_format: Format = PARQUET):
        self.spark = spark
        self.root = root
        self.format = file_format
        self.history = []
        for page in sorted(map(int, self._names(_MARKER_DIR)))[-2:]:
            self.history += self._page(page)
        while self.history and (previous_number := self.current[0].first - 1):
            page_versions = self._page(previous_number // self.PAGE)
            if previous_number not in {version.number for version in page_versions}:
                raise FileNotFoundError(
                    f"the marker of version {previous_number} is missing from {root}"
                )
            self.history = page_versions + self.history

    def _names(self, subdir: str) -> list[str]:
        file_system, path = hadoop_path(self.spark, f"{self.root}/{subdir}")
        is_new_dataset = subdir == _MARKER_DIR and not file_system.exists(path)
        return (
            []
            if is_new_dataset
            else [status.getPath().getName() for status in file_system.listStatus(path)]
        )

    def _page(self, page: int) -> list[Version]:
        return sorted(map(self._version, self._names(f"{_MARKER_DIR}/{page}")))

    def _version(self, name: str) -> Version:
        number, first, label = _VERSION_NAME.fullmatch(name).groups()
        return Version(int(number), int(first), f"{self.root}/{name}", label)

    @property
    def next_number(self) -> int:
        """The next version number."""
        return self.history[-1].number + 1 if self.history else 1

    @property
    def current(self) -> list[Version]:
        """The versions that have not been superseded, oldest first."""
        active_versions: list[Version] = []
        for version in reversed(self.history):
            if not active_versions or version.number < active_versions[-1].first:
                active_versions.append(version)
        return active_versions[::-1]

    def find(self, label: str | None) -> Version | None:
        """Return the version in the loaded history with ``label``, if any, even if it has been superseded."""
        return next(
            (version for version in self.history if label and version.label == label),
            None,
        )

    def publish(
        self, write_fn: Callable[[str], None], first: int = 1, label: str | None = None
    ) -> Version:
        """Write a new version with ``write_fn`` and commit it, superseding the versions from ``first`` onward."""
        name = f"v{self.next_number:08d}-from{first}-{uuid.uuid4().hex[:8]}" + (
            f"-{label}" if label else ""
        )
        version = self._version(name)
        write_fn(version.path)
        file_system, marker = hadoop_path(
            self.spark,
            f"{self.root}/{_MARKER_DIR}/{version.number // self.PAGE}/{name}",
        )
        file_system.create(marker, False).close()
        self.history.append(version)
        logger.info("published %s", version.path)
        return version

    def write(
        self,
        df: DataFrame,
        *,
        first: int = 1,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        allow_empty: bool = True,
    ) -> Version:
        """Commit ``df`` as a new version, superseding all previous versions by default."""

        def save(path: str) -> None:
            observation = Observation()
            output = (
                df
                if allow_empty
                else df.observe(observation, F.count("*").alias("rows"))
            )
            output.write.save(
                path,
                self.format.name,
                partitionBy=list(partition_by) or None,
                **self.format.options,
            )
            if not allow_empty and not observation.get.get("rows"):
                raise EmptyOutputError(f"refusing to publish no rows to {self.root}")

        return self.publish(save, first, label)

    def read(
        self,
        schema: StructType | str | None = None,
        versions: Sequence[Version] | None = None,
    ) -> DataFrame:
        """Read ``versions`` (default: the current ones). Given a schema, a dataset with no commits reads as empty."""
        paths = [
            version.path for version in (self.current if versions is None else versions)
        ]
        return self.spark.read.load(
            paths, self.format.name, schema, **self.format.options
        )


def _with_version(schema: StructType) -> StructType:
    return StructType(list(schema)).add("_version", "long")


class KeyedTable:
    """A merge-on-read table with upserts. Each key resolves to the row with the highest ``order``, then version.

    An upsert writes only its own rows, and reads deduplicate by key. Consecutive versions in the same compaction
    tier are merged as they accumulate, so the number of directories to read is logarithmic in the number of upserts.
    """

    MERGE_WIDTH = 8

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.dataset = Dataset(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.order = [*order, "_version"]

    @property
    def exists(self) -> bool:
        """Whether the table has any committed version."""
        return bool(self.dataset.history)

    def log(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones."""
        return self.dataset.read(_with_version(self.schema), versions)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined to ``matching``, which must have only key columns."""
        log = (
            self.log()
            if matching is None
            else lookup(self._near(matching), matching, matching.columns, "left_semi")
        )
        needs_dedup = len(self.dataset.current) > 1
        return (latest_per_key(log, self.key, self.order) if needs_dedup else log).drop(
            "_version", _BUCKET
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the stored rows with their ``_version``.

        A batch whose ``label`` is already committed is not written again, so replays are idempotent.
        """
        version = self.dataset.find(label)
        if version is None:
            while self._is_even_run(
                recent_versions := self.dataset.current[-self.MERGE_WIDTH :]
            ):
                compacted = self._arranged(
                    latest_per_key(self.log(recent_versions), self.key, self.order)
                )
                self.dataset.write(compacted, first=recent_versions[0].first)
            version_number = self.dataset.next_number
            versioned = df.withColumn("_version", F.lit(version_number).cast("long"))
            version = self.dataset.write(
                self._arranged(versioned), first=version_number, label=label
            )
        return self.dataset.read(_with_version(df.schema), [version])

    def compact(self) -> None:
        """Rewrite the table as one version sorted by key, so reads need no shuffle and filters can skip files."""
        if self.exists:
            self.dataset.write(
                latest_per_key(self.log(), self.key, self.order).orderBy(self.key)
            )

    def _near(self, matching: DataFrame) -> DataFrame:
        """Return lookup candidates: a superset of the stored rows whose keys appear in ``matching``."""
        return self.log()

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Apply the table's physical layout before writing. A no-op unless overridden."""
        return df

    def _is_even_run(self, versions: Sequence[Version]) -> bool:
        return (
            len(versions) == self.MERGE_WIDTH
            and len({version.number - version.first for version in versions}) == 1
        )


class BucketedTable(KeyedTable):
    """A keyed table optimized for small key lookups, such as those made by streaming micro-batches.

    Files are sorted by a hash bucket of the first key column. Lookups push down a bucket filter, so Parquet skips
    the row groups and pages of all other buckets.
    """

    BUCKETS = 4096

    def log(self, versions: Sequence[Version] | None = None) -> DataFrame:
        return self.dataset.read(
            _with_version(self.schema).add(_BUCKET, "long"), versions
        )

    def compact(self) -> None:
        if self.exists:
            self.dataset.write(
                self._arranged(latest_per_key(self.log(), self.key, self.order))
            )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(self.BUCKETS))

    def _near(self, matching: DataFrame) -> DataFrame:
        bucket_ids = (
            matching.agg(F.collect_set(self._bucket())).first()[0]
            if self.exists
            else []
        )
        return self.log().where(
            f"{_BUCKET} IN ({', '.join(map(str, bucket_ids or [-1]))})"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(_BUCKET, self._bucket())
            .hint("rebalance", _BUCKET)
            .sortWithinPartitions(_BUCKET)
        )
