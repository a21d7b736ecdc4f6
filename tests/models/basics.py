"""Shared helpers for the reference models."""

import json
import math
import posixpath
import re
from collections import defaultdict

import regex

MODELS = {}
WHITESPACE_CHARS = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
)
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"

# Regular expressions for secret detection.
SECRET_PATTERNS = {
    "api_key": r"sk-[A-Za-z0-9]{10,}",
    "cloud_key": r"AKIA[0-9A-Z]{16}",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ip": r"\b\d{1,3}(\.\d{1,3}){3}\b",
    "windows_path": r"[A-Za-z]:\\[^\n\r]*",
    "password": r"(?i)password\s*=\s*.+",
    "token": r"(?i)token\s*=\s*.+",
}


def model(function):
    MODELS[function.__name__] = function
    return function


def select_columns(row, column_names, **extra_columns):
    return {name: row[name] for name in column_names.split()} | extra_columns


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns.split())].append(row)
    return groups


def sort_rows(rows, order_by):
    return sorted(rows, key=lambda row: [row[name] for name in order_by.split()])


def distinct(rows, key_columns):
    return [group[0] for group in group_rows(rows, key_columns).values()]


def newest(rows, key_columns, order_by):
    return [
        sort_rows(group, order_by)[-1]
        for group in group_rows(rows, key_columns).values()
    ]


def default(value, fallback):
    return fallback if value is None else value


def trim(text):
    return (text or "").strip(WHITESPACE_CHARS)


def words(text):
    return re.findall(f"[^{WHITESPACE_CHARS}]+", text or "")


def lines(text):
    return [line.decode() for line in (text or "").encode().splitlines()]


def stem(path):
    return posixpath.splitext(posixpath.basename(path))[0]


def suffix(path):
    return posixpath.splitext(path)[1].lower()


def titled(text):
    follows_cased = [
        prev_char.islower() or prev_char.istitle() for prev_char in " " + text
    ]
    return "".join(
        char.lower() if in_word else char.upper()
        for char, in_word in zip(text, follows_cased)
    )


def finite(number):
    return number is not None and math.isfinite(number)


def parse_decimal(text):
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text)
    )
    return float(text) if is_decimal and finite(float(text)) else None


def parse_json_object(text):
    try:
        return typed(json.loads(text or "", parse_constant=int), dict)
    except ValueError:
        return None


def typed(value, *types):
    return value if type(value) in types else None


def get_nested(value, path, *types):
    for key in path.split("."):
        value = (typed(value, dict) or {}).get(key)
    return typed(value, *types) if types else value


def kinds(text, patterns=SECRET_PATTERNS, terms=None):
    matched_names = [
        name
        for name, pattern in patterns.items()
        if re.search(pattern, text or "", re.ASCII)
    ]
    return sorted(
        matched_names
        + ["extra"] * any(term and term in (text or "") for term in terms or ())
    )


def sliding_text_windows(text):
    return list(
        filter(None, (trim(text[offset:][:900]) for offset in range(0, len(text), 780)))
    )


def covering_windows(items):
    offsets = [
        offset
        for offset in range(0, len(items), 1000)
        if offset == 0 or offset + 200 < len(items)
    ]
    return [items[offset : offset + 1200] for offset in offsets]
