"""Write validation, last-write-wins deduplication and search for vector points in named collections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.vectors import first_non_empty_vector, is_valid_vector
from loreloom.operators.joins import lookup, lookup_by_serial
from loreloom.operators.neighbours import SearchConfig
from loreloom.operators.ordering import latest_per_key
from loreloom.operators.validation import validate

POINT_KEY = ["collection_name", "point_id"]
WRITE_KEY = ["write_seq", *POINT_KEY]
PAYLOAD = ["text", "source", "chunk", "ext", "title", "doc_id", "poc_key", "meta"]

# Clients send the vector under one of these names.
VECTOR_NAMES = ("vector", "embedding", "vec_values")


def coalesce_vector_columns(writes: DataFrame) -> DataFrame:
    """Coalesce the ``VECTOR_NAMES`` columns into a single ``vector`` column, taking the first non-empty one."""
    return writes.withColumn("vector", first_non_empty_vector(*VECTOR_NAMES)).drop(
        *VECTOR_NAMES[1:]
    )


def is_valid_point() -> Column:
    """Return whether a row from ``coalesce_vector_columns`` has an ID and a valid vector."""
    return F.col("point_id").isNotNull() & is_valid_vector("vector")


def validate_writes(writes: DataFrame) -> DataFrame:
    """Apply ``coalesce_vector_columns`` and add each write's validation failures as ``reasons``."""
    failure_conditions = {
        "missing_id": F.col("point_id").isNull(),
        "missing_vector": F.col("vector").isNull(),
        "unusable_vector": F.col("vector").isNotNull() & ~is_valid_vector("vector"),
    }
    return validate(coalesce_vector_columns(writes), failure_conditions)


@dataclass(frozen=True)
class PointSet:
    """Stored points and their write log.

    ``rows`` has one row per point. ``log`` contains those rows plus any superseded versions and duplicates, and is
    cheaper to read: searches use it to size their tiles and fetch payloads without reading the vectors again.
    """

    rows: DataFrame
    log: DataFrame

    @classmethod
    def from_writes(cls, writes: DataFrame) -> "PointSet":
        """Build a point set from a write log, keeping each point's valid write with the highest ``write_seq``."""
        return cls(
            latest_per_key(
                coalesce_vector_columns(writes).where(is_valid_point()),
                POINT_KEY,
                ["write_seq"],
            ),
            writes,
        )

    @property
    def has_copies(self) -> bool:
        """Whether the log may contain duplicates of a stored point."""
        return self.log is not self.rows

    def search(
        self,
        queries: DataFrame,
        *query_key: str,
        payload: Sequence[ColumnOrName] = (),
        point_tags: Column | None = None,
        carry: Sequence[str] = (),
        keep: Column | str = "true",
        drop_copies: bool = True,
        **options,
    ) -> DataFrame:
        """Return each query's nearest neighbours in its collection, with the ``payload`` columns.

        ``options`` are passed to ``SearchConfig``. The narrow ``carry`` columns are shuffled with the vectors, so
        the ``keep`` filter can use them before the payload join. If ``drop_copies`` is false, a hit is returned once
        per duplicate of its payload in the log. This avoids a payload shuffle when the caller can deduplicate in a
        shuffle of its own.
        """
        tags = [] if point_tags is None else [point_tags.alias("tags")]
        hits = self._hits(
            SearchConfig(query_key, ["point_id"], **options),
            queries.where(is_valid_vector("vector")),
            self.rows.select(*WRITE_KEY, "vector", *carry, *tags),
            self.log.select(*WRITE_KEY, *payload) if payload else None,
            keep,
        )
        # Deduplicate the hits rather than the log, so downstream per-query steps can reuse the partitioning.
        if payload and self.has_copies and drop_copies:
            return hits.repartition(*query_key).dropDuplicates([*query_key, "rank"])
        return hits

    def _hits(
        self,
        config: SearchConfig,
        queries: DataFrame,
        points: DataFrame,
        payloads: DataFrame | None,
        keep: Column | str,
    ) -> DataFrame:
        # Each write in a log has its own sequence number. In a store, all points indexed from files have write_seq 0.
        join_fn = lookup_by_serial if self.has_copies else lookup
        return config.within_groups(
            queries, points, ["collection_name"], self.log, payloads, keep, join_fn
        )
