"""Test WARC round trips, and the merged capture index against a plain sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from loreloom.llm.capture_index import build_capture_index, url_key
from loreloom.llm.queries import archived_pages
from loreloom.llm.warc import read_archives, resolve_revisits, write_archives
from loreloom.llm.warc_records import read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import (
    append_raw_rows,
    assert_same_rows,
    evaluate_expression,
    make_dataframe,
    collect_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
BODIES = [
    *EDGE_CASE_TEXTS,
    "a\r\n\r\nWARC/1.1\r\n\r\n",
    prose(1, 200_000),
    "one",
    "one",
    None,
]


def local(archive_uri: str) -> Path:
    return Path(unquote(urlparse(archive_uri).path))


def test_equivalent_urls_normalize_to_same_key(spark):
    urls = [
        "HTTP://www.Example.com:80/A?y=2&x=1#top",
        "https://me@example.com/a?x=1&y=2",
    ]
    urls += ["http://m.example.org:8080", "DNS:x", None]
    assert evaluate_expression(spark, url_key, urls) == [
        *["com,example)/a?x=1&y=2"] * 2,
        "org,example,m:8080)/",
        "dns:x",
        "",
    ]


def test_payloads_round_trip_and_are_readable_by_offset(spark, tmp_path):
    header_injection_url = "http://a.example/é x\r\nWARC-Type: fake"
    rows = [
        (i, header_injection_url if i % 2 else None, body, None)
        for i, body in enumerate(BODIES)
    ]
    pages_df = (
        make_dataframe(spark, PAGE_SCHEMA, rows)
        .coalesce(2)
        .selectExpr("*", "1 AS payload", "2 AS digest")
    )
    manifest_df = write_archives(
        pages_df, tmp_path / "out put", min_revisit_bytes=1, max_archive_bytes=1500
    )
    assert manifest_df.count() > 2
    records = sorted(
        collect_rows(resolve_revisits(read_archives(manifest_df))),
        key=lambda row: row["page_id"],
    )
    assert {row["url"] for row in records} == {
        "about:blank",
        "http://a.example/é%20x%0D%0AWARC-Type:%20fake",
    }
    for record, body in zip(records, BODIES, strict=True):
        is_revisit = body == "one" and record["page_id"] != BODIES.index("one")
        assert record["payload"] == (None if is_revisit else (body or "").encode())
        assert record["refers_to"] == (BODIES.index("one") if is_revisit else None)
        member = gzip.decompress(
            local(record["archive"]).read_bytes()[record["offset"] :][
                : record["length"]
            ]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            (record["payload"] or b"") + b"\r\n\r\n"
        )


def test_detects_truncated_and_corrupt_archives(spark, tmp_path):
    manifest_df = write_archives(
        make_dataframe(spark, PAGE_SCHEMA, [(1, "u", "true words", None)]),
        tmp_path / "out",
    )
    record = read_archives(manifest_df).first()
    path = local(record.archive)
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(path.read_bytes()[:-5])))
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()[record.offset :]).replace(
                b"true", b"fake"
            )
        )
    )
    with pytest.raises(PythonException, match="digest"):
        read_archives(manifest_df).collect()


def test_capture_index_orders_and_numbers_captures_with_skewed_urls(spark, tmp_path):
    # This timestamp falls in a DST gap in the session time zone.
    start = datetime(2025, 3, 30, 2, 30)
    timestamps = [start + timedelta(seconds=i * 37 % 50 / 4) for i in range(300)]
    rows = [
        (i, f"http://{i % 7 * (i % 2)}.example/", str(i % 5), timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    rows += [rows[0], rows[9], (None, "http://0.example/x", "0", start)]
    manifest_df = write_archives(
        make_dataframe(spark, PAGE_SCHEMA, rows).repartition(5),
        tmp_path / "out",
        F.col("fetched"),
    )
    index = sorted(
        collect_rows(build_capture_index(read_archives(manifest_df, False), 20)),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in index] == list(range(len(rows)))
    assert [(row["url"], row["captured_at"]) for row in index] == sorted(
        (url, fetched) for _, url, _, fetched in rows
    )
    capture_counts = Counter(row["url_key"] for row in index)
    expected = [
        (i + 1, count) for count in capture_counts.values() for i in range(count)
    ]
    assert [(row["capture_no"], row["n_captures"]) for row in index] == expected


@pytest.mark.parametrize("bodies", [BODIES, []])
def test_duplicate_payloads_are_archived_as_revisits_of_first_response(
    spark, tmp_path, bodies
):
    folder = append_raw_rows(
        tmp_path,
        "pages",
        [dict(page_id=i, html=body) for i, body in enumerate(bodies)][::-1],
    )
    payloads = [(body or "").encode() for body in bodies]
    expected = [
        dict(
            page_id=i,
            payload_bytes=len(payload),
            payload_digest=base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            record_type="response" if payloads.index(payload) == i else "revisit",
            refers_to=None if payloads.index(payload) == i else payloads.index(payload),
        )
        for i, payload in enumerate(payloads)
    ]
    assert_same_rows(collect_rows(archived_pages(spark, folder)), expected)
