"""Detect secrets and PII. Only the matched categories are reported, never the matched text."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column


class Pattern(NamedTuple):
    """A regex and a literal present in every match, used as a prefilter to skip the slower regex on most texts."""

    regex: str
    literal: str = ""


# Secrets and PII in documents and transcripts. The lookbehind in the email patterns only prevents the search from
# restarting inside a long word.
SECRET_PATTERNS = {
    "api_key": Pattern(r"sk-[A-Za-z0-9]{10,}", "sk-"),
    "cloud_key": Pattern(r"AKIA[0-9A-Z]{16}", "AKIA"),
    "email": Pattern(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "@"
    ),
    "ip": Pattern(r"(?<!\w)\d{1,3}(\.\d{1,3}){3}(?!\w)", "."),
    "windows_path": Pattern(r"[A-Za-z]:\\[^\n\r]*", ":\\"),
    "password": Pattern(r"(?id)password\s*=\s*.+", "="),
    "token": Pattern(r"(?id)token\s*=\s*.+", "="),
}

# PII in on-screen text.
SCREEN_PATTERNS = {
    "email": Pattern(
        r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}", "@"
    ),
    "phone": Pattern(r"\+?\d[\d\-\s]{7,}\d"),
    "id": Pattern(r"(?i)(?:PAN|AADHAAR|PASSPORT|SSN|EMPID)\s*[:\-]?\s*[A-Z0-9\-]{4,}"),
}


def matched_kinds(
    text: ColumnOrName,
    patterns: Mapping[str, Pattern] = SECRET_PATTERNS,
    extra_terms: ColumnOrName | None = None,
) -> Column:
    """Return the sorted names of the patterns that match the text, or an empty array for null text.

    Includes 'extra' if the text contains any non-empty element of the ``extra_terms`` array (case-sensitive).
    """
    text = as_column(text)
    matches = {
        name: text.contains(pattern.literal) & text.rlike(pattern.regex)
        for name, pattern in patterns.items()
    }
    if extra_terms is not None:
        matches["extra"] = F.exists(
            extra_terms, lambda term: (term != "") & text.contains(term)
        )
    return F.array_compact(
        F.array(*[F.when(matches[name], name) for name in sorted(matches)])
    )
