"""Reference models for the jobs that maintain and search collections. Search compares every query with every point."""

import hashlib
import math
import re
from itertools import combinations, groupby

import numpy as np
import regex

from tests.models.basics import (
    WHITESPACE_CHARS,
    sliding_text_windows,
    default,
    distinct,
    finite,
    kinds,
    model,
    select_columns,
    trim,
    words,
)


def is_valid_vector(vector):
    return bool(vector) and all(map(finite, vector)) and any(vector)


def wanted(request):
    return max(1, default(request["top_k"], 5))


def errors(request):
    violations = {
        "empty_question": not trim(request["question"]),
        "top_k_range": not 0 < default(request["top_k"], 5) < 11,
    }
    return [name for name in violations if violations[name]]


def is_web_fallback_enabled(request):
    return trim(request["web_fallback"]).lower() in "1 true yes y on".split()


def best_score(hits):
    return max([0.0] + [hit["score"] for hit in hits])


def route(request, hits):
    return (
        "kb"
        if best_score(hits) >= 0.35
        else (
            "web"
            if is_web_fallback_enabled(request) and request["has_web_key"]
            else "weak_kb"
        )
    )


def lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    code_points = np.array([ord(char) for char in right], int)
    for char in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (code_points == ord(char)))
        )
    return int(dp_row[-1])


def fuzzy(question, text):
    left = set(words(question))
    right = set(words(text))
    if not left or not right:
        return 0.0
    token_strings = [
        " ".join(sorted(left & right) + sorted(diff))
        for diff in ([], left - right, right - left)
    ]
    return max(
        2 * lcs_length(a, b) / len(a + b) for a, b in combinations(token_strings, 2)
    )


def matches_filters(request, hit):
    return (hit["ext"] or "").lower() == request["ext"].lower()


def rank_hits(request, hits, column_names):
    return [
        select_columns(hit, column_names, request_id=request["request_id"], rank=rank)
        for rank, hit in enumerate(hits, start=1)
    ]


def word_counts(text):
    counts = np.zeros(256)
    for word in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()):
        counts[hashlib.md5(word.encode()).digest()[0]] += 1
    return counts
