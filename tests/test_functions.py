"""Test column functions against the standard library, using random synthetic and deliberately malformed text."""

import csv
import io
import json
import random
import time
import uuid
from datetime import datetime
from difflib import SequenceMatcher

import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loreloom.functions import (
    chunking,
    csv_text,
    json_trees,
    json_values,
    numbers,
    paths,
    similarity,
    text,
    times,
)
from loreloom.functions.ids import uuid5
from loreloom.functions.json_values import parse_object, string_at, limit_json_depth
from loreloom.functions.markup import html_to_markdown, without_tags
from loreloom.functions.sensitive import SCREEN_PATTERNS, matched_kinds
from loreloom.plans.media.thumbnails import with_topic
from tests.models import basics, knowledge, media, retrieval
from tests.support import evaluate_expression, make_dataframe


def random_texts(tokens, count=400, max_tokens=12) -> list:
    rng = random.Random(1)
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


TEXT_SAMPLES = random_texts(
    [
        "a",
        "B",
        "é",
        "ß",
        "😀",
        "3",
        "'",
        ".",
        "/",
        "_",
        " ",
        "\xa0",
        "\u2028",
        "\x1f",
        "\r",
        "\n",
        '"',
    ]
)
SINGLE_BYTES = [bytes([byte]) for byte in b"ab\x01\x80\xbf\xbd\xef\xed\xa0\xc2\xf0\x90"]
BYTE_SAMPLES = random_texts([*SINGLE_BYTES, b"\xef\xbf\xbd"], 3000)
JSON_SAMPLES = random_texts(
    ["{", "}", '{"a":1}', '"a"', ":", ",", "[", "]", "1", "01", " ", "'", "NaN", "\n"],
    5000,
    5,
)
SENSITIVE_TEXT_SAMPLES = random_texts(
    [
        "1.",
        "23",
        "4",
        "a",
        "é",
        "@",
        ".co",
        "token",
        "=",
        " ",
        "\n",
        "-",
        "pan",
        "C:\\",
    ],
    5000,
)


@pytest.mark.parametrize(
    "function, expected, values",
    [
        (text.strip, basics.trim, TEXT_SAMPLES + [basics.WHITESPACE_CHARS]),
        (text.words, basics.words, TEXT_SAMPLES + [basics.WHITESPACE_CHARS]),
        (text.lines, basics.lines, TEXT_SAMPLES),
        (text.title_case, basics.titled, TEXT_SAMPLES),
        (text.decode_dropping, lambda raw: raw.decode(errors="ignore"), BYTE_SAMPLES),
        (text.decode_replacing, lambda raw: raw.decode(errors="replace"), BYTE_SAMPLES),
        (without_tags, knowledge.untagged, random_texts(["<", ">", "a", "\n"])),
        (paths.extension, basics.suffix, TEXT_SAMPLES),
        (paths.stem, basics.stem, TEXT_SAMPLES),
        (uuid5, lambda name: str(uuid.uuid5(uuid.NAMESPACE_URL, name)), TEXT_SAMPLES),
        (json_values.ascii_literal, json.dumps, TEXT_SAMPLES + ["\\\x7f\x00\b\f"]),
        (
            lambda value: json_values.parse_object(value).isNull(),
            lambda raw: basics.parse_json_object(raw) is None,
            JSON_SAMPLES,
        ),
        (matched_kinds, basics.kinds, SENSITIVE_TEXT_SAMPLES),
        (
            lambda value: matched_kinds(value, SCREEN_PATTERNS),
            lambda raw: basics.kinds(raw, media.OCR_PII_PATTERNS),
            SENSITIVE_TEXT_SAMPLES,
        ),
    ],
)
def test_matches_python_reference(spark, function, expected, values):
    value_type = "binary" if isinstance(values[0], bytes) else "string"
    actual = evaluate_expression(spark, function, values, value_type)
    assert [
        value for value, result in zip(values, actual) if result != expected(value)
    ] == []


def test_round_half_even_uses_exact_float_value(spark):
    values = [thousandths / 1000 for thousandths in range(-995, 20000, 10)] + [
        1e300,
        float("inf"),
    ]
    rounded = evaluate_expression(
        spark, lambda value: numbers.round_half_even(value, 2), values, "double"
    )
    assert rounded == [round(value, 2) for value in values]


def test_time_functions_ignore_session_time_zone(spark):
    berlin_dst_gap_ts = datetime(2025, 3, 30, 2, 30, 0, 999999)
    assert evaluate_expression(
        spark, times.iso_milliseconds, [berlin_dst_gap_ts], "timestamp_ntz"
    ) == ["2025-03-30T02:30:00.999"]
    assert evaluate_expression(
        spark, times.start_of_hour, [berlin_dst_gap_ts], "timestamp_ntz"
    ) == [datetime(2025, 3, 30, 2)]


def test_chunking_fully_covers_long_texts(spark):
    texts = [
        ("wörd 😀 " * 200_000)[:size]
        for size in (0, 1, 780, 781, 1200, 1201, 2200, 2201, 1_400_000)
    ]
    assert evaluate_expression(spark, chunking.stripped_windows, texts) == [
        basics.sliding_text_windows(value) for value in texts
    ]
    assert evaluate_expression(spark, chunking.character_windows, texts) == [
        basics.covering_windows(value) for value in texts
    ]
    expected_word_windows = [
        [" ".join(window) for window in basics.covering_windows(value.split())]
        for value in texts
    ]
    assert (
        evaluate_expression(spark, chunking.word_windows, texts)
        == expected_word_windows
    )


def test_token_windows_preserve_whitespace_and_overlap(spark):
    actual = evaluate_expression(
        spark,
        lambda value: chunking.token_windows(value, 4, 1),
        [" one  two,\nthree 你好 x", "a b", " "],
    )
    assert actual == [["one  two,\nthree", "three 你好 x"], ["a b"], []]


def test_overlap_must_be_smaller_than_the_window(spark):
    with pytest.raises(ValueError, match="overlap"):
        chunking.character_windows("text", 100, 100)


def test_csv_round_trip(spark):
    cells = random_texts(["a", ",", '"', "\r\n", "\n", " "], 900, 4)
    rows = [cells[start : start + 3] for start in range(0, 900, 3)] + [
        ["wide"] * 50_000,
        ['"' * 50_000, ""],
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    parsed = evaluate_expression(
        spark,
        lambda value: F.transform(csv_text.records(value), csv_text.cells),
        [buffer.getvalue()],
    )
    assert parsed == [rows]


def test_html_to_markdown_matches_reference_on_random_complete_tags(spark):
    tags = [
        "<p>",
        "</H1>",
        "<h3 x>",
        "<br/>",
        '<a href="u">',
        "</a>",
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<b>",
    ]
    pages = random_texts([*tags, "&amp;", "lt;", "&#233;", "text", " ", "\n"], 2000)
    assert evaluate_expression(spark, html_to_markdown, pages) == [
        knowledge.markdown(page) for page in pages
    ]


def test_deeply_nested_json_does_not_overflow_stack():
    depth = 30_000
    raw_json = '{"content":[' * depth + '{"text":"bottom","type":"text"}' + "]}" * depth
    tree = json_trees.load_object(raw_json)
    assert json_trees.flatten_rich_text(tree) == "bottom"
    assert json_trees.to_canonical_json(tree) == raw_json


def test_lone_surrogate_is_escaped_or_replaced():
    document = json_trees.load_object('{"a": "\\uD800"}')
    assert json_trees.to_canonical_json(document) == '{"a":"\\ud800"}'
    assert json_trees.text_or_none(document["a"]) == "\ufffd"


SHORT_TEXT_STRATEGY = st.text("ab c😀", max_size=90)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3),
)


@settings(deadline=None, derandomize=True)
@given(st.dictionaries(st.text(), JSON_VALUE_STRATEGY, max_size=4))
def test_canonical_json_normalizes_key_order_whitespace_and_escapes(document):
    canonical = json_trees.to_canonical_json(
        json_trees.load_object(json.dumps(document, indent=2))
    )
    assert canonical == json.dumps(
        document, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(SHORT_TEXT_STRATEGY, SHORT_TEXT_STRATEGY), min_size=1, max_size=5
    )
)
@example(
    [
        ("ab" * 31 + "a", "ba" * 40),
        ("ab" * 32, "ba" * 40),
        ("abc", "ca" * 1500),
        ("", ""),
    ]
)
def test_similarity_metrics_match_reference(pairs):
    for left, right in pairs:
        assert (
            similarity.gestalt_ratio(left, right)
            == SequenceMatcher(None, left, right, autojunk=False).ratio()
        )
    assert list(similarity.common_subsequence_lengths(pairs)) == [
        retrieval.lcs_length(*pair) for pair in pairs
    ]
    assert list(similarity.word_set_ratios(*zip(*pairs))) == [
        retrieval.fuzzy(*pair) for pair in pairs
    ]


def test_word_set_similarity_scores_duplicate_pairs(spark):
    texts = ["red fox", None, "a fox", "red fox", "", "grey owl", "a fox"] * 20
    scores = evaluate_expression(
        spark,
        lambda value: similarity.word_set_similarity(F.lit("red fox"), value),
        texts,
    )
    assert scores == [retrieval.fuzzy("red fox", value or "") for value in texts]


def test_whitespace_matches_unicode_property():
    assert set(text.WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


@pytest.mark.parametrize(
    "broken",
    [
        '<a href="x">link ',
        '<a href="x" ',
        "<a ",
        "</a ",
        "<p ",
        "<H1 ",
        "<br ",
        "<script ",
        "</script ",
    ],
)
def test_large_malformed_html_converts_within_time_limit(spark, broken):
    # Synthetic, deliberately malformed HTML.
    body = broken * (1_000_000 // len(broken))
    pages = [
        body + "end",
        body + "></a>end",
        '<a href="u">' + body + "end",
        "end<script>" + body,
    ]
    start_time = time.monotonic()
    assert all(
        page.endswith("end") or broken == "<script "
        for page in evaluate_expression(spark, html_to_markdown, pages)
    )
    assert time.monotonic() - start_time < 30


def test_topic_extraction_handles_long_whitespace_runs(spark):
    scripts_df = make_dataframe(
        spark,
        "script string",
        [("\n" * 300_000 + "x\n Title : a" + " " * 300_000 + "b ",)],
    )
    assert with_topic(scripts_df).first().topic == "a" + " " * 300_000 + "b"


def test_parse_object_requires_single_complete_value_at_any_depth(spark):
    unclosed_json = '{"text": "x", "tree": ' + "[" * 1100 + "]" * 1100
    documents = [
        unclosed_json + "}",
        unclosed_json,
        '{"text":"x"},"0"',
        '{"text":"x"},"0"]',
    ]
    actual = evaluate_expression(
        spark,
        lambda line: string_at(parse_object(limit_json_depth(line)), "$.text"),
        documents,
    )
    assert actual == ["x", None, None, None]
