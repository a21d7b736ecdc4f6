"""Decode, clean and split text. Whitespace follows the Unicode definition, and lengths are in code points."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, as_column

# Characters with the Unicode White_Space property, and the corresponding regex patterns.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
LINE_END = r"\r\n|\r|\n"
TERM = r"[\p{L}\p{N}]+"

# String values interpreted as true.
TRUTHY = ("1", "true", "yes", "y", "on")


def coalesce_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def first_non_empty(*texts: ColumnOrName, default: str | None = None) -> Column:
    """Return the first value that is neither null nor empty, falling back to ``default``."""
    return F.coalesce(*map(non_empty, texts), F.lit(default))


def render(template: str, **fields: Column) -> Column:
    """Fill each ``{name}`` in ``template`` from ``fields``, falling back to the column of that name.

    Nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(fields.get(name, name))
    return F.concat_ws("", *parts)


def strip(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Remove leading and trailing ``characters``."""
    return F.btrim(text, F.lit(characters))


def strip_end(text: ColumnOrName, characters: str = WHITE_SPACE) -> Column:
    """Remove trailing ``characters``."""
    return F.rtrim(text, F.lit(characters))


def cut(text: ColumnOrName, length: int) -> Column:
    """Truncate the text to ``length`` code points."""
    return F.substring(text, 1, length)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~coalesce_text(text).rlike(NON_SPACE)


def is_truthy(text: ColumnOrName) -> Column:
    """Parse a string flag as a boolean, ignoring case and surrounding whitespace. Null is false."""
    return F.lower(strip(coalesce_text(text))).isin(*TRUTHY)


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from every match of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: ColumnOrName) -> Column:
    """Split the text into words on whitespace."""
    return find_all(text, f"{NON_SPACE}+")


def terms(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase alphanumeric terms."""
    return find_all(F.lower(text), TERM)


def lines(text: ColumnOrName) -> Column:
    """Split into lines on LF, CRLF or CR. A trailing newline adds no line, and empty text yields an empty array."""
    return find_all(text, rf"(?!\z)([^\r\n]*+)(?:{LINE_END})?", 1)


def split_sentences(text: ColumnOrName) -> Column:
    """Split the text into sentences on whitespace that follows '.', '!' or '?'."""
    return F.array_remove(F.split(strip(text), f"(?<=[.!?]){SPACE}+"), "")


def collapse_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and strip both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def collapse_blank_lines(text: ColumnOrName) -> Column:
    """Collapse consecutive empty lines into one and strip both ends."""
    return strip(F.regexp_replace(text, r"\n\n\n+", "\n\n"))


def normalize_line_endings(text: ColumnOrName) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def normalize_for_comparison(text: ColumnOrName) -> Column:
    """Lowercase, collapse whitespace and strip sentence-ending punctuation (including the danda) from both ends."""
    return strip(F.lower(collapse_spaces(text)), " .!?\u0964")


def sentence_per_line(text: ColumnOrName) -> Column:
    """Format words joined by single spaces as one sentence per line, removing spaces before punctuation."""
    detokenized = F.regexp_replace(text, " (?=[,.!?;:])", "")
    return F.regexp_replace(detokenized, "(?<=[.!?\u0964]) ", "\n")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of cased letters. Unlike ``initcap``, this converts "o'neil 3d" to "O'Neil 3D"."""
    cased = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
    runs = find_all(text, f"[{cased}]+|[^{cased}]+")
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.concat(
                F.upper(cut(run, 1)), F.lower(F.substr(run, F.lit(2)))
            ),
        ),
        "",
    )


def decode_replacing(content: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(content).cast("string"))


def decode_dropping(content: ColumnOrName) -> Column:
    """Decode UTF-8 bytes, dropping invalid sequences.

    Any U+FFFD already in the input is escaped first so it is not mistaken for a replaced invalid sequence.
    """
    raw = as_column(content).cast("string")
    escaped = replace(replace(raw, "\x01", "\x01a"), "\ufffd", "\x01b")
    repaired = replace(F.make_valid_utf8(escaped), "\ufffd", "")
    return F.coalesce(
        F.try_validate_utf8(raw),
        replace(replace(repaired, "\x01b", "\ufffd"), "\x01a", "\x01"),
    )


def replace(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(text, F.lit(old), F.lit(new))
