"""Parse and round floating-point numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.text import SPACE, replace

MEGABYTE = 1024 * 1024

_DECIMAL = rf"\A{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither infinite nor NaN (which Spark sorts above infinity)."""
    return F.abs(number) < float("inf")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding whitespace as a double.

    Anything else yields null, including strings that a cast would accept ("nan", "1f").
    """
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("double")


def round_half_even(number: ColumnOrName, scale: int) -> Column:
    """Round the double's exact value to ``scale`` decimal places, rounding exact ties to even.

    ``bround`` uses the shortest decimal representation instead, so it treats 2.675 (really 2.67499...) as a tie.
    """
    return F.coalesce(
        replace(F.format_number(number, scale), ",", "").try_cast("double"), number
    )


def clamp(number: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the number to the range from ``low`` to ``high``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))
