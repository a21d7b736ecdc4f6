"""TIMESTAMP_NTZ helpers. Unlike ``date_format``, these never convert through the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column

_ISO_MILLISECONDS = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d\.\d{3}\z"


def iso_milliseconds(time: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss.SSS, truncating to milliseconds rather than rounding."""
    text = as_column(time).cast("string")
    return F.concat(
        text.substr(1, 10),
        F.lit("T"),
        text.substr(12, 8),
        F.lit("."),
        F.rpad(text.substr(21, 3), 3, "0"),
    )


def parse_iso_milliseconds(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-ddTHH:mm:ss.SSS, returning null for invalid input."""
    return F.regexp_extract(text, _ISO_MILLISECONDS, 0).try_cast("timestamp_ntz")


def start_of_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(time), as_column(time).cast("date").cast("timestamp_ntz")
    )
