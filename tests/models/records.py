"""Reference models for the jobs that process issues, write-ups, blog drafts and reviews."""

import re
from itertools import accumulate

from tests.models.basics import (
    WHITESPACE_CHARS,
    default,
    get_nested,
    parse_json_object,
    lines,
    model,
    trim,
    typed,
)


def flatten_to_text(node):
    if isinstance(node, list):
        return "".join([flatten_to_text(child) for child in node])
    if get_nested(node, "type") == "text":
        return get_nested(node, "text", str) or ""
    return flatten_to_text(get_nested(node, "content", list) or []) + "\n" * (
        get_nested(node, "type") in ("paragraph", "heading")
    )


def summary(record):
    if record["llm_reply"] is not None:
        reply_lines = [
            trim(line.strip(" -•")) for line in lines(record["llm_reply"]) if trim(line)
        ]
        first, *rest = reply_lines or ["Summary unavailable."]
        voiceover = " ".join(rest[5:] or ["In this POC..."])[:600]
        return dict(
            method="model", tldr=first[:160], bullets=rest[:5], voiceover=voiceover
        )
    columns_by_label = {
        "Goal": "goal",
        "Setup": "steps_taken",
        "Issue": "issues",
        "Fix": "fixes",
        "Result": "outcome",
    }
    values = {
        label: record[column]
        for label, column in columns_by_label.items()
        if record[column]
    }
    bullets = [
        f"{label}: {typed(value, str) or value[0] or ''}"
        for label, value in values.items()
    ]
    return dict(
        method="rule",
        tldr=record["title"][:160] or "POC done",
        bullets=(bullets + ["—"] * 5)[:5],
    ) | {
        "voiceover": "This quick POC demonstrates the setup, issues, fixes, and outcome."
    }


def chunk_by_lines(text):
    remaining_lines = lines(text)
    while remaining_lines:
        n_lines = 1 + sum(
            total < 800
            for total in accumulate(
                len(line) // 8 or 1 for line in remaining_lines[:800]
            )
        )
        yield "\n".join(remaining_lines[:n_lines])
        remaining_lines = remaining_lines[n_lines:]


def assign_split(review):
    return (
        f"{review['type'].lower()}_labeled"
        if review["sentiment"]
        else "train_unlabeled"
    )
