"""Validation and arithmetic helpers for embedding vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column


def first_non_empty_vector(*vectors: ColumnOrName) -> Column:
    """Return the first vector that is neither null nor empty."""
    return F.coalesce(
        *[F.when(F.size(vector) > 0, as_column(vector)) for vector in vectors]
    )


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that the vector is non-empty, non-zero and has only finite, non-null elements. Never returns null.

    ``array_contains`` returns null when there is no match and the array contains a null, so no higher-order function
    is needed and the check stays in whole-stage codegen.
    """
    no_missing_values = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return F.coalesce(
        no_missing_values & ~max_abs.isin(0.0, -0.0, float("inf")), F.lit(False)
    )


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def divide_vector(vector: ColumnOrName, divisor: Column) -> Column:
    """Divide each element by ``divisor`` in double precision."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a valid vector (see ``is_valid_vector``) to unit length in double precision."""
    return divide_vector(vector, norm(vector))
