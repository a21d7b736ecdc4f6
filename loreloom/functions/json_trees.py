"""Executor-side JSON helpers for what Spark expressions cannot handle: arbitrary depth and exact number literals."""

import json
import re
import sys
from json.scanner import py_make_scanner

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def load_object(text: str | None) -> dict | None:
    """Strictly parse a single JSON object, or return None. Number literals are preserved verbatim as bytes."""
    if text is None:
        return None
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_reject_constant
    )
    try:
        try:
            value = decoder.decode(text)
        except RecursionError:
            value = _decode_deep(decoder, text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _decode_deep(decoder: json.JSONDecoder, text: str):
    """Parse with the pure-Python scanner, whose depth is limited by memory rather than the C stack."""
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def get_nested(value, *keys: str):
    """Look up a path of ``keys`` in nested objects, returning None if the path does not exist."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text_or_none(value) -> str | None:
    """Replace lone surrogates with U+FFFD so the string can be stored. Return None for non-string values."""
    return _LONE_SURROGATE.sub("\ufffd", value) if isinstance(value, str) else None


def to_canonical_json(value) -> str:
    """Serialize a parsed value with sorted keys, no whitespace and minimal escaping, so equal values match as text."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, bytes):
            parts.append(item.decode())
        elif isinstance(item, str):
            parts.append(json.encoder.encode_basestring(item))
        elif isinstance(item, dict):
            tokens = [
                token for key in sorted(item) for token in (b",", key, b":", item[key])
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        elif isinstance(item, list):
            tokens = [token for element in item for token in (b",", element)]
            stack += reversed([b"[", *tokens[1:], b"]"])
        else:
            parts.append(json.dumps(item))
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):x}", "".join(parts))


def flatten_rich_text(root) -> str:
    """Extract plain text from a ``{type, text, content}`` node tree, adding a newline after paragraphs and headings."""
    newline_node = {"type": "text", "text": "\n"}
    parts, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += reversed(node)
        elif get_nested(node, "type") == "text":
            parts.append(text_or_none(node.get("text")) or "")
        elif isinstance(node, dict):
            if node.get("type") in ("paragraph", "heading"):
                stack.append(newline_node)
            if isinstance(node.get("content"), list):
                stack.append(node["content"])
    return "".join(parts)
