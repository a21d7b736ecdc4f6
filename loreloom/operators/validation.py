"""Declarative validation that records every rule a row fails, so invalid rows are quarantined without failing a job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASONS = "reasons"


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``reasons`` column listing the rules that each row fails, in the order given.

    ``rules`` maps each rule name to a condition that is true for invalid rows.
    """
    return df.withColumn(
        REASONS,
        F.array_compact(
            F.array(*[F.when(failed, name) for name, failed in rules.items()])
        ),
    )


def missing(*columns: str) -> dict[str, Column]:
    """Build a ``missing_NAME`` null check for each required column or struct field."""
    return {
        f"missing_{name.rpartition('.')[2]}": F.col(name).isNull() for name in columns
    }


def is_valid() -> Column:
    """Return whether a validated row passed every rule."""
    return F.size(REASONS) == 0


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reasons`` column."""
    return validated.where(is_valid()).drop(REASONS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``reasons``."""
    return validated.where(~is_valid())


def require_range(name: str, value: float, low: float, high: float) -> None:
    """Fail fast with ``ValueError`` if a job setting is outside the inclusive range ``[low, high]``."""
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, not {value}")
