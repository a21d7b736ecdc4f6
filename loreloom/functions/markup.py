"""Convert HTML to basic Markdown and parse Markdown front matter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, let
from loreloom.functions.text import non_empty, replace, collapse_blank_lines, strip

# Named HTML entities supported by ``decode_entities``.
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": "\xa0",
    "&copy;": "©",
    "&middot;": "·",
}

# Each pattern scans a page once, even if the HTML is malformed. Most resume at the previous match (\G) and commit to
# the next opening tag: if it is unclosed, so are all later ones. _NON_CONTENT instead captures the unclosed remainder
# in group 2 so that it can be restored.
_NAME_END, _TAG_END = r"(?=[\s/>])", r"[^>]*+>"
_NON_CONTENT = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}{_TAG_END}.*?(?:</\1{_NAME_END}{_TAG_END}?|\z))"
    rf"|(<(?:script|style){_NAME_END}.*?(?=<!--|\z))"
)
_HREF = r'[^>]*?\shref="([^">]*+)"'
_LINK = (
    rf"(?is)\G((?:[^<]++|<(?!a\s)|<a(?!{_HREF})[^>]*+)*+)"
    rf"<a(?>{_HREF}){_TAG_END}(?>(.*?)</a{_NAME_END}){_TAG_END}"
)
_ENTITY = r"\A&(?:#\d+|#[xX]\p{XDigit}+|[a-z]+);"


def without_tags(text: ColumnOrName) -> Column:
    """Strip tags by removing everything from a '<' to the next '>', even across lines.

    Text after an unclosed '<' is captured and restored, so it is scanned once rather than once per '<'.
    """
    return F.regexp_replace(text, r"<[^>]++>|(<[^>]*+\z)", "$1")


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"#0*(\d{1,7});", 1).try_cast("int")
    hexadecimal = F.conv(
        non_empty(F.regexp_extract(entity, r"#[xX]0*(\p{XDigit}{1,6});", 1)), 16, 10
    ).cast("int")

    def decode_code_point(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return F.when(
            is_valid, F.decode(F.unhex(F.format_string("0000FEFF%08X", code)), "UTF-32")
        ).otherwise("\ufffd")

    return let(F.coalesce(decimal, hexadecimal), decode_code_point)


def decode_entities(text: ColumnOrName) -> Column:
    """Decode numeric and common named entities in a single pass: "&amp;lt;" becomes "&lt;"."""
    entity_map = F.create_map(
        *[F.lit(item) for pair in NAMED_ENTITIES.items() for item in pair]
    )

    def decode_leading_entity(segment: Column, entity: Column) -> Column:
        decoded_numeric = F.when(
            entity.startswith("&#"), _decode_numeric_entity(entity)
        )
        decoded = F.coalesce(
            decoded_numeric, F.try_element_at(entity_map, entity), entity
        )
        return F.concat(decoded, F.substr(segment, F.length(entity) + 1))

    def decode_segment(segment: Column) -> Column:
        return let(
            F.regexp_extract(segment, _ENTITY, 0),
            lambda entity: decode_leading_entity(segment, entity),
        )

    return F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), "")


def _replace_tags(text: Column, tag_pattern: str, replacement: str) -> Column:
    pattern = rf"(?i)\G((?:[^<]++|<(?!{tag_pattern}{_NAME_END}))*+)<({tag_pattern}){_NAME_END}{_TAG_END}"
    return F.regexp_replace(text, pattern, f"$1{replacement}")


def html_to_markdown(html: ColumnOrName) -> Column:
    """Convert HTML to text with Markdown links and headings. Blocks become paragraphs; scripts and styles are dropped."""
    text = F.regexp_replace(
        F.regexp_replace(html, _NON_CONTENT, "$2"), _LINK, "$1[$4]($3)"
    )
    text = _replace_tags(text, "h[1-6]", "<$2>")
    for level in range(1, 7):
        text = replace(
            replace(text, f"<H{level}>", f"<h{level}>"),
            f"<h{level}>",
            f"\n\n{'#' * level} ",
        )
    text = _replace_tags(text, "br", "\n")
    text = _replace_tags(text, "(?:/h[1-6]|/?(?:p|div|li|ul|ol|tr|title))", "\n\n")
    return collapse_blank_lines(decode_entities(without_tags(text)))


def _parse_header_entry(entry: Column) -> Column:
    key_and_value = F.split(entry, ":", 2)
    value = F.regexp_replace(strip(key_and_value[1]), r"""(?s)\A(["'])(.*)\1\z""", "$2")
    return F.struct(strip(key_and_value[0]).alias("k"), value.alias("v"))


def _deduplicate_keys(pairs: Column) -> Column:
    return let(
        F.reverse(pairs),
        lambda reversed_pairs: F.filter(
            reversed_pairs,
            lambda pair, position: F.array_position(reversed_pairs["k"], pair["k"])
            == position + 1,
        ),
    )


def parse_front_matter(text: ColumnOrName) -> Column:
    """Split an article at its first two '---' delimiters into a struct of ``status``, ``metadata`` and ``body``.

    The header contains flat ``key: value`` lines and '#' comments. The status is 'none' if there is no header,
    'malformed' if a line has no key, and 'ok' otherwise. Metadata is sorted by key and only populated for 'ok'.
    """

    def build_result(status: str, metadata: Column, body: ColumnOrName) -> Column:
        return F.named_struct(
            F.lit("status"),
            F.lit(status),
            F.lit("metadata"),
            metadata,
            F.lit("body"),
            body,
        )

    def parse_header(entries: Column, body: Column) -> Column:
        metadata = F.sort_array(
            _deduplicate_keys(F.transform(entries, _parse_header_entry))
        )
        valid = F.forall(entries, lambda entry: F.instr(entry, ":") > 1)
        return F.when(valid, build_result("ok", metadata, body)).otherwise(
            build_result("malformed", F.array(), body)
        )

    def parse_parts(parts: Column) -> Column:
        header_lines = F.transform(F.split(parts[1], "\n"), lambda line: strip(line))
        entries = F.filter(
            header_lines, lambda line: (line != "") & ~line.startswith("#")
        )
        parsed = let(
            entries, lambda bound_entries: parse_header(bound_entries, strip(parts[2]))
        )
        return F.when(F.size(parts) == 3, parsed).otherwise(
            build_result("none", F.array(), text)
        )

    return let(F.split(text, "---", 3), parse_parts)
