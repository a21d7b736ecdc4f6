"""Reference models for the file ingestion and indexing jobs."""

import csv
import io
import posixpath
import re
import uuid
from html import unescape

from tests.models.basics import (
    sliding_text_windows,
    covering_windows,
    default,
    distinct,
    parse_json_object,
    kinds,
    lines,
    model,
    sort_rows,
    stem,
    suffix,
    titled,
    trim,
    words,
)

VERSION_ORDER_COLUMNS = "modified_at file_id"
READERS_BY_EXTENSION = {
    ".md": "text",
    ".txt": "text",
    ".csv": "csv",
    ".html": "html",
    ".pdf": "pages",
    ".docx": "pages",
}


def decode_content(file):
    return file["content"].decode(errors="ignore")


def extract_plain_text(file):
    return re.sub("\r\n?", "\n", decode_content(file))


def extract_page_text(file):
    return "\n".join(page or "" for page in file["page_texts"])


def untagged(text):
    return re.sub("<[^>]+>", "", text)


def markdown(html):
    def replace_tag(match):
        closing_slash, name = re.match(r"<(/?)([^\s/>]*)", match[0].lower()).groups()
        if re.fullmatch("h[1-6]", name):
            return "\n\n" if closing_slash else "\n\n" + "#" * int(name[1]) + " "
        return (
            "\n\n"
            if name in "p div li ul ol tr title".split()
            else "\n" * (name == "br" and not closing_slash)
        )

    html = re.sub(
        r"(?is)<!--.*?(-->|\Z)|<(script|style)\b[^>]*>.*?(</\2\b[^>]*>|\Z)", "", html
    )
    html = re.sub(
        r'(?is)<a\s(?:[^>]*?\s)?href="([^"]*)"[^>]*>(.*?)</a\s*>', r"[\2](\1)", html
    )
    text = re.sub("<[^>]+>", replace_tag, html)
    text = re.sub(
        r"&(#\d+|#[xX][\da-fA-F]+|amp|lt|gt|quot|nbsp|copy|middot);",
        lambda match: unescape(match[0]),
        text,
    )
    return trim(re.sub("\n\n\n+", "\n\n", text))


def parse_csv_records(file):
    return [
        record
        for record in csv.reader(io.StringIO(decode_content(file), newline=""))
        if record
    ]


def preview(records):
    def escape_cell(cell):
        return (
            '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\r\n') else cell
        )

    n_columns = len(records[0])
    return "".join(
        ",".join(map(escape_cell, (record + [""] * n_columns)[:n_columns])) + "\n"
        for record in records[:2001]
    )


def chunk_file(file):
    reader = READERS_BY_EXTENSION.get(suffix(file["path"]))
    if reader is None or file["page_texts" if reader == "pages" else "content"] is None:
        return []
    if reader == "csv":
        return [preview(parse_csv_records(file))] if parse_csv_records(file) else []
    text = extract_page_text(file) if reader == "pages" else extract_plain_text(file)
    return sliding_text_windows(markdown(text) if reader == "html" else text)


def expected_stored_chunks(versions):
    chunks_by_key = {}
    for file in sort_rows(versions, VERSION_ORDER_COLUMNS):
        source = posixpath.basename(file["path"])
        for index, text in enumerate(chunk_file(file)):
            point_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{source}::{index}"))
            chunks_by_key[file["folder"], point_id] = file | dict(
                point_id=point_id, source=source, chunk=index, text=text
            )
    return chunks_by_key.values()


def chunk_by_words(text):
    windows = covering_windows(words(untagged(text)))
    return [
        dict(chunk=index, content=" ".join(window))
        for index, window in enumerate(windows)
    ]
