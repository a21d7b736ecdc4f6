"""End-to-end tests of every query on tables with nulls, duplicate rows and duplicate IDs, and on empty tables."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loreloom.llm.queries import JOBS
from tests.llm.corpus import EDGE_CASE_TEXTS, data_dir, prose, split_words
from tests.support import collect_rows

PER_DOCUMENT = [name for name in JOBS if name.startswith("document_")] + [
    "near_duplicate_components"
]

# Synthetic rows: different texts sharing an ID, three identical rows, and rows with a null ID.
EDGE_CASE_DOCUMENTS = [
    *({"doc_id": 10_000, "text": text} for text in EDGE_CASE_TEXTS),
    *[{"doc_id": 10_001, "text": prose(1)}] * 3,
    *({"doc_id": None, "text": text} for text in (None, prose(2))),
]


def run_all_jobs(spark, folder, transform) -> dict:
    """Apply ``transform`` to the smallest tables and run every job on them. Jobs mostly wait, so they run concurrently."""
    for name in ("documents", "labels", "pages", "embeddings"):
        source_table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, source_table), folder / f"{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: collect_rows(job(spark, str(folder))))
            for name, job in JOBS.items()
        }


def with_odd_rows(name: str, given: pa.Table) -> pa.Table:
    first_row = given.slice(0, 1).to_pylist()[0]
    extra_rows = [
        first_row,
        *(first_row | {column: None} for column in first_row),
        *(EDGE_CASE_DOCUMENTS if name == "documents" else []),
    ]
    schema = pa.schema(field.with_nullable(True) for field in given.schema)
    extended_table = pa.Table.from_pylist(given.to_pylist() + extra_rows, schema)
    return extended_table.append_column(
        "score", pa.repeat("clash", len(extended_table))
    )


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("odd")


@pytest.fixture(scope="module")
def odd_results(spark, odd_folder):
    return run_all_jobs(spark, odd_folder, with_odd_rows)


@pytest.fixture(scope="module")
def odd_documents(odd_folder, odd_results):
    return pq.read_table(odd_folder / "documents.parquet").to_pylist()


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_rows_are_not_dropped_or_duplicated(odd_results, odd_documents, name):
    rows = odd_results[name].result()
    assert rows and all(row.get("held_out", False) is not None for row in rows)
    if name in PER_DOCUMENT:
        assert Counter(row["doc_id"] for row in rows) == Counter(
            doc["doc_id"] for doc in odd_documents
        )


def test_both_language_models_score_same_text_for_duplicate_ids(odd_results):
    rows = [
        row
        for row in odd_results["document_likelihoods"].result()
        if row["doc_id"] == 10_000
    ]
    actual = [
        (row["n_tokens"], round(-row["score"] * math.log2(10) / row["bits_per_byte"]))
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (len(split_words(text)) + 1, len((text or "").encode()) + 1)
        for text in EDGE_CASE_TEXTS
    )


def test_edge_case_pages_are_archived_exactly_once(odd_results, odd_folder):
    pages = pq.read_table(odd_folder / "pages.parquet").to_pylist()
    actual = Counter(
        (row["page_id"], row["payload_bytes"])
        for row in odd_results["archived_pages"].result()
    )
    assert actual == Counter(
        (page["page_id"], len((page["html"] or "").encode())) for page in pages
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    futures = run_all_jobs(spark, tmp_path, lambda _, given: given.slice(0, 0))
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        JOBS, []
    )
