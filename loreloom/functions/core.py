"""Helpers shared by the other column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark inlines an expression wherever it is used, so inside a lambda it is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def coalesce_array(items: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is null or not positive."""
    return coalesce_array(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def collect_in_order(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Intended for groups of bounded size."""
    sort_keys = [
        as_column(key).alias(f"key_{position}") for position, key in enumerate(order_by)
    ]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, as_column(value).alias("value")))
    )["value"]


def pairs(**values: Column) -> Column:
    """Build the array of ``(k, v)`` string structs that stores a point's free-form metadata."""
    return F.array(
        *[
            F.struct(F.lit(k).alias("k"), v.cast("string").alias("v"))
            for k, v in values.items()
        ]
    )


def get_metadata_value(metadata: ColumnOrName, key: str) -> Column:
    """Return the value of the first metadata entry matching ``key``, or null if there is none."""
    return F.get(F.filter(metadata, lambda pair: pair["k"] == key), 0)["v"]


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]
