"""Parse and format RFC 4180 CSV text stored in a column.

Spark's CSV reader applies one header to all files and ``from_csv`` needs a fixed schema, whereas every file in a
knowledge folder has its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.functions.text import find_all, replace

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_CELL = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'


def records(text: ColumnOrName) -> Column:
    """Split CSV text into unparsed records at each unquoted LF or CRLF, skipping empty lines."""
    return F.array_remove(find_all(text, rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n)?", 1), "")


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(cell.like('"%"'), replace(inner, '""', '"')).otherwise(cell)


def cells(record: ColumnOrName) -> Column:
    """Split a record into cells and unquote them, leaving the values otherwise unchanged."""
    return F.transform(
        find_all(F.concat(record, F.lit(",")), f"({_CELL}),", 1), _unquote
    )


def _quote(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), replace(cell, '"', '""'), F.lit('"'))
    return F.when(cell.rlike('[,"\r\n]'), quoted).otherwise(cell)


def format_csv_record(values: Column, num_columns: Column) -> Column:
    """Format an LF-terminated record with minimal quoting, truncated or padded to ``num_columns`` cells."""
    record = F.array_join(F.transform(F.slice(values, 1, num_columns), _quote), ",")
    return F.concat(
        record, F.repeat(F.lit(","), num_columns - F.size(values)), F.lit("\n")
    )
