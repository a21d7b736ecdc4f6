"""A persistent inverted file (IVF) index: points are clustered into cells, and each query probes only some of them.

Cell members are stored in shard files, sorted by collection and cell. A search shuffles only the queries: each is
routed to the shards of its probed cells, and the task for a shard reads just that file. Unprobed shards are not read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from loreloom.operators.clustering import Cells, cluster, route_to_cells
from loreloom.operators.joins import lookup
from loreloom.operators.matrices import COSINE
from loreloom.operators.neighbours import SearchConfig
from loreloom.operators.points import POINT_KEY, WRITE_KEY, PointSet
from loreloom.session import materialize
from loreloom.sources.task_files import open_file_system
from loreloom.sources.workspace import Workspace

GROUP_KEY = ["collection_name", "dim"]
DEFAULT_REACH = 1.5
SHARD_POINTS = 65536

_CELL_SCHEMA = "collection_name string, dim int, cell int"
_CENTROID_SCHEMA = f"{_CELL_SCHEMA}, centre array<double>, size bigint, cohesion double, shards array<string>"
_MEMBER_SCHEMA = f"{_CELL_SCHEMA}, point_id string, write_seq bigint, ext string, vector array<float>"
_DIGEST_SCHEMA = "collection_name string, digest bigint"


def _source_version(points: PointSet) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    files = points.log.sparkSession.read.load(
        [unquote(uri) for uri in points.log.inputFiles()], "binaryFile"
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


class VectorIndex:
    """A workspace's vector index. Refreshes are incremental and reuse the shards of unchanged collections."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.dataset = workspace.dataset("vector_index")

    def _part(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{version.path}/{name}" for version in self.dataset.current)
        )

    @property
    def centres(self) -> DataFrame:
        """The centroid of each cell, with the ``shards`` that contain its members."""
        return self._part("centres", _CENTROID_SCHEMA)

    @property
    def new_members(self) -> DataFrame:
        """The points clustered in the latest version, with their cell assignments."""
        return self._part("members", _MEMBER_SCHEMA)

    def refresh(self, points: PointSet, rebuild: bool = False) -> "VectorIndex":
        """Recluster the collections that changed since they were indexed, or all of them if ``rebuild`` is set."""
        version = _source_version(points)
        is_incremental = self.dataset.history and not rebuild
        if is_incremental and self.dataset.history[-1].label == version:
            return self
        df = materialize(
            points.rows.select(
                *WRITE_KEY, "ext", "vector", F.size("vector").alias("dim")
            )
        )
        digests = materialize(
            df.groupBy("collection_name").agg(
                F.bit_xor(F.xxhash64(*df.columns)).alias("digest")
            )
        )
        reused_centroids = None
        if is_incremental:
            unchanged = digests.join(
                self._part("digests", _DIGEST_SCHEMA), digests.columns
            ).select("collection_name")
            reused_centroids = self.centres.join(unchanged, "collection_name")
            df = materialize(lookup(df, unchanged, ["collection_name"], "left_anti"))
        self.publish(
            cluster(df, GROUP_KEY, "point_id"), digests, version, reused_centroids
        )
        return self

    def publish(
        self,
        cells: Cells,
        digests: DataFrame,
        version: str,
        reused: DataFrame | None = None,
        shard_points: int = SHARD_POINTS,
    ) -> None:
        """Commit new ``cells`` and the previous version's ``reused`` centroids, with the source digests and version."""

        def write_index(path: str) -> None:
            sorted_members = cells.members.orderBy(*GROUP_KEY, "cell", "point_id")
            sorted_members.write.option("maxRecordsPerFile", shard_points).parquet(
                f"{path}/members"
            )
            members = self.spark.read.schema(_MEMBER_SCHEMA).parquet(f"{path}/members")
            cell_shards = members.groupBy(*GROUP_KEY, "cell").agg(
                F.collect_set("_metadata.file_path").alias("shards")
            )
            centroids = cells.centres.join(cell_shards, [*GROUP_KEY, "cell"])
            (
                centroids if reused is None else centroids.unionByName(reused)
            ).write.parquet(f"{path}/centres")
            digests.write.parquet(f"{path}/digests")

        self.dataset.publish(write_index, label=version)

    def search(
        self,
        queries: DataFrame,
        config: SearchConfig,
        reach: float = DEFAULT_REACH,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Return each query's hits from the probed cells of its collection, with the member columns in ``carry``."""
        shards = self.centres.withColumn("shard", F.explode("shards")).drop("shards")
        probes = materialize(
            route_to_cells(
                queries.withColumn("dim", F.size("vector")),
                shards,
                GROUP_KEY,
                config,
                reach,
            )
        )
        columns = [*GROUP_KEY, "cell", "point_id", "vector", *carry]
        score_tile, schema = config.tile_scorer(
            probes.drop("shard"), self.new_members.select(columns)
        )
        arrow_schema = to_arrow_schema(schema)

        def search_shard(batch: pa.Table) -> pa.Table:
            file_system, path = open_file_system(batch["shard"][0].as_py())
            members = pq.ParquetFile(path, filesystem=file_system).read(
                columns, use_threads=False
            )
            query_idx, member_idx = (
                t.select(GROUP_KEY).to_pandas().groupby(GROUP_KEY).indices
                for t in (batch, members)
            )
            tiles = (
                score_tile(batch.take(idx), members.take(member_idx[group]))
                for group, idx in query_idx.items()
            )
            return pa.concat_tables(
                pa.table(hits, schema=arrow_schema) for hits in tiles
            )

        splits = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / (4 * config.tile_queries)).alias("parts")
        )
        salted = lookup(probes, splits, ["shard"]).withColumn(
            "part", F.pmod(F.xxhash64(*config.query_key), "parts")
        )
        return config.merge(
            salted.groupBy("shard", "part").applyInArrow(search_shard, schema), probes
        )


@dataclass(frozen=True)
class IndexedPoints(PointSet):
    """A point set that uses a vector index for search."""

    index: VectorIndex
    reach: float = DEFAULT_REACH

    def _hits(
        self,
        config: SearchConfig,
        queries: DataFrame,
        points: DataFrame,
        payloads: DataFrame | None,
        predicate: Column | str,
    ) -> DataFrame:
        if "tags" in points.columns or config.metric != COSINE:
            raise ValueError("the index serves only unfiltered searches by cosine")
        passthrough_columns = [
            name for name in points.columns if name not in (*POINT_KEY, "vector")
        ]
        hits = self.index.search(
            queries, config, self.reach, passthrough_columns
        ).where(predicate)
        return hits if payloads is None else lookup(hits, payloads, WRITE_KEY)


def open_indexed_points(
    points: PointSet, index_dir: str | None, reach: float = DEFAULT_REACH
) -> IndexedPoints:
    """Refresh the index in ``index_dir`` from ``points`` and return a point set backed by it."""
    index = VectorIndex(Workspace(points.rows.sparkSession, index_dir)).refresh(points)
    return IndexedPoints(points.rows, points.log, index, reach)
