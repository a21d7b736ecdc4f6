"""Join helpers for skewed keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loreloom.functions.core import alias_columns
from loreloom.session import materialize

BROADCAST_GROUPS = 100_000
BROADCAST_ROWS = 1_000_000

# Up to this many groups are listed in an IN filter, which lets Parquet skip non-matching files and row groups.
LISTED_GROUPS = 32


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key, letting adaptive query execution split skewed keys.

    Spark splits a skewed partition only if both sides are shuffled for the join itself and nothing downstream relies
    on the join's partitioning. A dimension just grouped by the join key, or a subsequent aggregation, would pin a hot
    key to one task. Wrapping the key in a no-op expression before and after the join prevents both.
    """
    key_exprs = {name: F.greatest(name, name) for name in on}
    return facts.join(dimension.withColumns(key_exprs), list(on), how).withColumns(
        key_exprs
    )


def lookup_by_serial(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup`` on a join key whose first column is a serial number shared only by copies of a row.

    The remaining key columns are compared by hash, which guards against serial number collisions. Long IDs are
    therefore not shuffled with the dimension, and are shuffled with the facts only if a later step reads them.
    """
    serial_col, *other_keys = on
    hash_cols = {"_rest_of_key": F.xxhash64(*other_keys)}
    hashed_dimension = (
        dimension.dropna(subset=other_keys).withColumns(hash_cols).drop(*other_keys)
    )
    return lookup(
        facts.withColumns(hash_cols), hashed_dimension, [serial_col, *hash_cols]
    ).drop(*hash_cols)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger DataFrames fall back to a shuffle join.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


@dataclass(frozen=True)
class JoinSide:
    """One side of a many-to-many comparison.

    Rows are hash-partitioned by ``key``, with one partition for every ``tile_rows`` rows of a group. Group sizes are
    counted on ``census`` if given: a DataFrame that is cheaper to read and has roughly the same group distribution.
    """

    rows: DataFrame
    key: Sequence[str]
    tile_rows: int
    census: DataFrame | None = None


@dataclass(frozen=True)
class Tiles:
    """Both sides, ready to be joined or cogrouped on ``key``. Each left/right row pair of a group is in exactly one tile.

    ``prune`` takes any DataFrame with the group columns and drops the rows known to belong to no tile.
    """

    left: DataFrame
    right: DataFrame
    key: list[str]
    is_split: bool
    prune: Callable[[DataFrame], DataFrame] = lambda df: df

    def apply(
        self, func: Callable[[pa.Table, pa.Table], Mapping], schema: StructType
    ) -> DataFrame:
        """Call ``func`` on every tile with rows on both sides. It must return the columns of ``schema`` by name."""
        arrow_schema = to_arrow_schema(schema)

        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            has_both_sides = len(left) and len(right)
            return (
                pa.table(func(left, right), schema=arrow_schema)
                if has_both_sides
                else arrow_schema.empty_table()
            )

        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        left, right = (
            side.toDF(*side.columns).groupBy(self.key)
            for side in (self.left, self.right)
        )
        return left.cogroup(right).applyInArrow(process_tile, schema)


def _plan_tile_grid(left: JoinSide, right: JoinSide, on: Sequence[str]) -> DataFrame:
    """Return the number of partitions each side needs for every group present on both sides."""

    def tag_side(side: JoinSide) -> DataFrame:
        df = side.rows if side.census is None else side.census
        return df.select(
            *on, *alias_columns(_left=F.lit(side is left), _right=F.lit(side is right))
        )

    tagged_df = (
        tag_side(left) if left is right else tag_side(left).union(tag_side(right))
    )
    grid_df = tagged_df.groupBy(*on).agg(
        F.ceil(F.count_if("_left") / left.tile_rows).alias("_left_parts"),
        F.ceil(F.count_if("_right") / right.tile_rows).alias("_right_parts"),
    )
    return grid_df.withColumn(
        "_tiles", F.col("_left_parts") * F.col("_right_parts")
    ).where(F.col("_tiles") > 0)


def _make_group_filter(
    spark: SparkSession, groups: pa.Table
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter that keeps all rows of a small set of ``groups``. It may keep other rows too."""
    group_cols = groups.column_names
    if len(groups) <= LISTED_GROUPS:
        return lambda df: df.where(
            F.col(group_cols[0]).isin(groups[group_cols[0]].to_pylist())
        )
    groups_df = F.broadcast(spark.createDataFrame(groups))
    return lambda df: df.join(groups_df, group_cols, "left_semi")


def partition_into_tiles(
    left: JoinSide,
    right: JoinSide,
    on: Sequence[str],
    prune: bool = False,
    max_broadcast: int = BROADCAST_GROUPS,
) -> Tiles:
    """Split every group that is too large for one task into a grid of tiles of bounded size.

    The list of large groups is broadcast if it has at most ``max_broadcast`` entries; otherwise a regular join is
    used. If ``prune`` is set and the number of shared groups is within the same limit, right rows of other groups
    are dropped before the shuffle.
    """
    on = list(on)
    grid_df = _plan_tile_grid(left, right, on)
    large_groups_df = grid_df.where(F.col("_tiles") > 1)
    top_groups = (
        (grid_df if prune else large_groups_df)
        .orderBy(F.desc("_tiles"))
        .limit(max_broadcast + 1)
        .toArrow()
    )
    spark = grid_df.sparkSession
    prune_groups = (
        _make_group_filter(spark, top_groups.select(on))
        if prune and len(top_groups) <= max_broadcast
        else lambda df: df
    )

    groups_to_split = top_groups.filter(pc.field("_tiles") > 1)
    if len(groups_to_split) == 0:
        return Tiles(
            left.rows, prune_groups(right.rows), on, is_split=False, prune=prune_groups
        )
    if len(groups_to_split) <= max_broadcast:
        large_groups_df = F.broadcast(
            spark.createDataFrame(groups_to_split, grid_df.schema)
        )

    def assign_tiles(
        df: DataFrame, key: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        joined_df = lookup(df, large_groups_df, on, "left").fillna(
            1, ["_left_parts", "_right_parts"]
        )
        return joined_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*key), F.col(f"_{side}_parts")).alias(f"_{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_parts") - 1)).alias(
                f"_{other_side}_part"
            ),
        )

    return Tiles(
        assign_tiles(left.rows, left.key, "left", "right"),
        assign_tiles(prune_groups(right.rows), right.key, "right", "left"),
        [*on, "_left_part", "_right_part"],
        is_split=True,
        prune=prune_groups,
    )
