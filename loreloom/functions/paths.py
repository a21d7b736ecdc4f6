"""Parse file paths and URLs, and sanitize file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column
from loreloom.functions.text import replace, strip_end

# Matches the last extension of a base name. Leading dots, as in ".profile", do not start an extension.
_SUFFIX = r"([^.]\.*)(\.[^.]*)\z"


def base_name(path: ColumnOrName) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the last extension in lowercase, including the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(base_name(path), _SUFFIX, 2))


def stem(path: ColumnOrName) -> Column:
    """Return the base name without its last extension."""
    return F.regexp_replace(base_name(path), _SUFFIX, "$1")


def has_suffix(path: ColumnOrName, *suffixes: str) -> Column:
    """Check whether the path ends with one of ``suffixes``, ignoring case."""
    return as_column(path).rlike(rf"(?i)(?:{'|'.join(map(re.escape, suffixes))})\z")


def is_top_level(path: ColumnOrName) -> Column:
    """Check whether a relative path has no directory component."""
    return ~as_column(path).contains("/")


def strip_query_string(url: ColumnOrName) -> Column:
    """Return the part of the URL before the first question mark."""
    return F.substring_index(url, "?", 1)


def safe_name(title: ColumnOrName) -> Column:
    """Sanitize ``title`` as a file name: keep letters, numbers, '-' and '_', and replace non-trailing spaces with '_'."""
    return replace(
        strip_end(F.regexp_replace(title, r"[^\p{L}\p{N}_ -]", ""), " "), " ", "_"
    )
