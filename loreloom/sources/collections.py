"""Vector collections stored as Parquet: the sink for indexing jobs and a source for search jobs."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.functions.ids import fingerprint
from loreloom.operators.embedding import DEFAULT_PROVIDER, embed
from loreloom.operators.joins import broadcast_if_small, lookup
from loreloom.operators.points import PAYLOAD, POINT_KEY, PointSet
from loreloom.operators.validation import REASONS
from loreloom.plugins import Plugin, get_plugin_name
from loreloom.session import materialize, run_concurrently
from loreloom.sources.datasets import KeyedTable, Version
from loreloom.sources.tables import KEY_VALUE_PAIRS_TYPE, read_table
from loreloom.sources.workspace import Workspace

_POINT_SCHEMA = (
    "collection_name string, point_id string, write_seq bigint, written_at timestamp_ntz, vector array<float>, "
    f"text string, source string, chunk int, ext string, title string, doc_id string, poc_key string, meta {KEY_VALUE_PAIRS_TYPE}, "
    "file_id bigint, digest string, dim int, provider string, retired boolean, "
    "precedence struct<write_seq: bigint, written_at: timestamp_ntz, file_id: bigint, revision: int>"
)
_CATALOG_SCHEMA = (
    "collection_name string, dimension int, since_version bigint, provider string"
)

# Filters the stored points to those owned by an indexing job.
OwnershipFilter = Callable[[DataFrame], DataFrame]


class _PointTable(KeyedTable):
    """Point table that hides failed embeddings and rows written before their collection was recreated.

    Compaction drops those rows permanently. A deleted point leaves a tombstone (a ``retired`` row with no vector),
    which continues to supersede its older versions.
    """

    def __init__(self, workspace: Workspace, catalog: KeyedTable):
        super().__init__(
            workspace.spark,
            workspace.path("points"),
            _POINT_SCHEMA,
            POINT_KEY,
            ["precedence"],
        )
        self.catalog = catalog

    def log(self, versions: Sequence[Version] | None = None) -> DataFrame:
        log = super().log(versions).where(F.col("dim").isNotNull() | F.col("retired"))
        if not self.catalog.exists:
            return log
        # Join on a copy of collection_name to preserve predicate pushdown on the original column.
        entries = self.catalog.read().select(
            F.col("collection_name").alias("entry"), "since_version"
        )
        joined = lookup(
            log.withColumn("entry", F.col("collection_name")),
            entries,
            ["entry"],
            "left",
        )
        return joined.where(F.col("_version") >= F.zeroifnull("since_version")).select(
            log.columns
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        return super().read(matching).where(F.col("retired").isNull())


def _initial_precedence() -> Column:
    return F.struct("write_seq", "written_at", "file_id", F.lit(0).alias("revision"))


def _next_precedence() -> Column:
    return (
        F.col("precedence")
        .withField("revision", F.col("precedence.revision") + 1)
        .alias("precedence")
    )


def text_key() -> Column:
    """Return the embedding cache key: a hash of collection, provider and text, or null if the provider is null."""
    return F.when(
        F.col("provider").isNotNull(),
        fingerprint("collection_name", "provider", "text"),
    ).alias("text_key")


class CollectionStore:
    """A workspace's vector collections: a point table and a catalog of each collection's dimension and provider.

    Writes to the same ID are resolved by highest ``write_seq``, then ``written_at``, then ``file_id``. A batch of
    current chunks supersedes previously stored rows. Recreating a collection only updates its catalog row, which
    atomically hides all of its earlier points.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.catalog = workspace.table("catalog", _CATALOG_SCHEMA, ["collection_name"])
        self.table = _PointTable(workspace, self.catalog)

    def points(self) -> PointSet:
        """Return the current snapshot of stored points."""
        df = self.table.read()
        return PointSet(df, df)

    def upsert(self, points: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert points (one row per ID) and return the stored rows. Missing columns are filled with nulls."""
        derived_columns = {
            "dim": F.array_size("vector"),
            "precedence": F.greatest("precedence", _initial_precedence()),
            "write_seq": F.zeroifnull("write_seq"),
        }
        return self.table.upsert(
            self._with_all_columns(points).withColumns(derived_columns), label
        )

    def record_dimensions(self, stored: DataFrame, afresh: str | None = None) -> None:
        """Register the upserted collections in the catalog, recreating any whose dimension changed.

        ``afresh`` names a boolean column that forces recreation even if the dimension is unchanged.
        """
        by_collection = stored.where(F.col("dim").isNotNull()).groupBy(
            "collection_name"
        )
        incoming = by_collection.agg(
            *alias_columns(
                dim=F.max("dim"), version=F.max("_version"), embedder=F.max("provider")
            ),
            F.bool_or(afresh or F.lit(False)).alias("afresh"),
        )
        needs_reset = F.col("afresh") | (F.col("dim") != F.col("dimension"))
        is_changed = (
            F.col("dimension").isNull()
            | needs_reset
            | (~F.col("embedder").eqNullSafe(F.col("provider")))
        )
        since_version = F.when(needs_reset, F.col("version")).otherwise(
            F.zeroifnull("since_version")
        )
        catalog_columns = alias_columns(
            dimension=F.col("dim"),
            since_version=since_version,
            provider=F.col("embedder"),
        )
        changed = incoming.join(self.catalog.read(), "collection_name", "left").where(
            is_changed
        )
        self.catalog.upsert(changed.select("collection_name", *catalog_columns))

    def index(
        self,
        chunks: DataFrame,
        provider: Plugin = DEFAULT_PROVIDER,
        *,
        recreate: bool = False,
        owned: OwnershipFilter | None = None,
        label: str | None = None,
        **embed_options,
    ) -> DataFrame:
        """Embed the ``text`` of ``chunks``, upsert them, and return the stored chunks with their ``vector``.

        Missing collections are created. A dimension mismatch recreates the collection if ``recreate`` is set, and
        otherwise fails before writing. Chunks with no embedding are quarantined, and ``owned`` points absent from
        ``chunks`` are tombstoned. A named provider reuses the embeddings it has already stored in the collection.
        A labelled micro-batch never reads stored points: it is embedded in full, and its own timestamps determine
        its precedence.
        """
        is_merge = self.table.exists and label is None
        points = self._with_all_columns(chunks).withColumn(
            "provider", F.lit(get_plugin_name(provider)).cast("string")
        )
        points = points.withColumn(
            "digest", fingerprint("provider", "file_id", *PAYLOAD)
        )
        points = materialize(points) if is_merge else points
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        new_vector = embed(
            F.when(F.col("vector").isNull(), F.col("text")), provider, **embed_options
        )
        updates = (self._changes(points) if is_merge else points).withColumns(
            {
                "written_at": F.coalesce("written_at", now),
                "vector": F.coalesce("vector", new_vector),
            }
        )
        if self.catalog.exists and not recreate:
            self._refuse_other_dimensions(updates := materialize(updates))
        if is_merge and owned:
            stale = owned(self.points().rows).join(points, POINT_KEY, "left_anti")
            tombstones = stale.select(
                *POINT_KEY, _next_precedence(), F.lit(True).alias("retired")
            )
            updates = updates.unionByName(tombstones, allowMissingColumns=True)
        stored = self.upsert(updates, label).where(F.col("retired").isNull())

        rejected = stored.where(F.col("dim").isNull()).select(
            *POINT_KEY, F.lit(["no_vector"]).alias(REASONS)
        )
        quarantine = self.workspace.table(
            "quarantine/embeddings", rejected.schema, POINT_KEY
        )
        run_concurrently(
            stored.sparkSession,
            lambda: self.record_dimensions(stored),
            lambda: quarantine.upsert(rejected, label),
        )
        if is_merge:
            join_keys = [*POINT_KEY, "digest"]
            stored = points.drop("vector").join(
                self.points().rows.select(*join_keys, "vector"), join_keys
            )
        return stored.where(F.col("vector").isNotNull()).select(
            *chunks.columns, "vector"
        )

    def _changes(self, points: DataFrame) -> DataFrame:
        """Return new or changed points, with any reusable vector and a higher precedence than the rows they replace.

        A point counts as committed only once the catalog records its provider, so an interrupted run is reprocessed.
        """
        current = self.points().rows
        committed = lookup(
            current, self.catalog.read(), ["collection_name", "provider"], "left_semi"
        )
        changed = points.drop("precedence", "vector").join(
            committed, [*POINT_KEY, "digest"], "left_anti"
        )
        updates = materialize(
            changed.join(
                current.select(*POINT_KEY, _next_precedence()), POINT_KEY, "left"
            )
        )
        text_keys = broadcast_if_small(updates.select(text_key()).distinct())
        cached_vectors = (
            current.select(text_key(), "vector")
            .join(text_keys, "text_key")
            .dropDuplicates(["text_key"])
        )
        return lookup(
            updates.select("*", text_key()), cached_vectors, ["text_key"], "left"
        ).drop("text_key")

    def _refuse_other_dimensions(self, points: DataFrame) -> None:
        incoming = points.select(
            "collection_name", F.array_size("vector").alias("dim")
        ).distinct()
        if (
            row := incoming.join(self.catalog.read(), "collection_name")
            .where("dim != dimension")
            .first()
        ):
            raise ValueError(
                f"collection {row.collection_name!r} has {row.dimension} dimensions, not {row.dim}"
            )

    def _with_all_columns(self, points: DataFrame) -> DataFrame:
        existing_columns = set(points.columns)
        missing_fields = [
            field for field in self.table.schema if field.name not in existing_columns
        ]
        return points.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )


def open_store(spark: SparkSession, store_dir: str) -> CollectionStore:
    """Open the store in ``store_dir``, raising ``FileNotFoundError`` if it does not exist."""
    store = CollectionStore(Workspace(spark, store_dir))
    if not store.table.exists:
        raise FileNotFoundError(f"no collections are stored in {store_dir}")
    return store


def open_points(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> PointSet:
    """Load the points to search from ``store_dir`` if given, otherwise by replaying the ``point_writes`` table."""
    if store_dir is None:
        return PointSet.from_writes(read_table(spark, data_dir, "point_writes"))
    return open_store(spark, store_dir).points()
