"""Test that each search hit gets its own payload exactly once, despite duplicate, superseded and incomplete writes."""

import pytest
from loreloom.operators.points import PointSet
from loreloom.plans.retrieval.answers import ask_routed_job
from loreloom.sources.collections import open_points
from tests.support import LazyTables, append_raw_rows, make_dataframe


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> LazyTables:
    # All documents and questions are synthetic.
    def make_write(
        write_seq: int, point_id: str | None, slope: float, text: str | None, **payload
    ) -> dict:
        return (
            dict(write_seq=write_seq, point_id=point_id, vector=[1.0, slope], text=text)
            | payload
        )

    def make_request(request_id: int, question: str | None, **options) -> dict:
        return (
            dict(request_id=request_id, question=question, question_vector=[1.0, 0.0])
            | options
        )

    writes = [
        make_write(1, "rewritten", 0.0, "red fox", title="Stale"),
        make_write(
            2,
            "rewritten",
            0.1,
            "grey owl",
            title="Fresh",
            source="owl.md",
            doc_id="owl",
            ext=".md",
        ),
        make_write(3, "rewritten", 0.0, "red fox", title="Refused", vector=[]),
        *[
            make_write(
                4,
                "resent",
                0.2,
                "red fox",
                title="",
                source="fox.md",
                chunk=1,
                ext=".MD",
            )
        ]
        * 8,
        make_write(5, "twin", 0.2, "red fox", source="twin.txt", ext=".txt"),
        make_write(6, "", 0.05, None, doc_id="nameless"),
        make_write(7, None, 0.0, "red fox"),
        make_write(8, "blank", 0.15, "", title="", source=""),
        make_write(9, "padded", 0.4, " a red\nfox ", title="Padded"),
        make_write(
            10, "twin", 0.0, "red hen", title="Elsewhere", collection_name="other"
        ),
        make_write(11, "", 0.1, "fox", doc_id="", collection_name="other"),
        *(make_write(12 + i, f"far{i}", 0.5 + i / 10, f"fox {i}") for i in range(4)),
    ]
    requests = [
        *[make_request(1, "red fox")] * 2,
        make_request(2, "red fox"),
        make_request(3, "grey fox", ext=".md", top_k=2),
        make_request(4, "red fox", collection_name="other"),
        make_request(
            5,
            "red fox",
            collection_name="unknown",
            web_fallback=" Yes",
            has_web_key=True,
        ),
        *[make_request(6, None)] * 2,
        make_request(7, ""),
        make_request(8, "red fox", question_vector=None),
    ]
    data_dir = tmp_path_factory.mktemp("awkward")
    append_raw_rows(data_dir, "point_writes", writes[::2])
    append_raw_rows(data_dir, "point_writes", writes[1::2])
    return LazyTables(append_raw_rows(data_dir, "ask_requests", requests))


def test_points_with_same_write_seq_keep_their_own_payloads(spark, tmp_path):
    keys = [
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b", "x"),
        (1, "a", None),
        (1, None, "x"),
        (None, "a", "z"),
    ]
    writes = [
        dict(
            write_seq=write_seq,
            collection_name=name,
            point_id=point_id,
            vector=[1.0],
            text=f"{name}/{point_id}",
        )
        for write_seq, name, point_id in keys
    ]
    points = open_points(spark, append_raw_rows(tmp_path, "point_writes", writes))
    query_rows = [
        (query_id, name, [1.0], 5) for query_id, name in enumerate(["a", "b", None])
    ]
    queries_df = make_dataframe(
        spark,
        "query int, collection_name string, vector array<float>, k int",
        query_rows,
    )
    hits_df = points.search(queries_df, "query", payload=["text"]).select(
        "query", "rank", "point_id", "text"
    )
    assert sorted(map(tuple, hits_df.collect())) == [
        (0, 1, "x", "a/x"),
        (0, 2, "y", "a/y"),
        (1, 1, "x", "b/x"),
    ]


def test_source_list_does_not_fetch_unused_fallback_fields(spark, awkward, monkeypatch):
    original_search = PointSet.search
    search_results = []

    def search_spy(*args, **kwargs):
        search_results.append(original_search(*args, **kwargs))
        return search_results[-1]

    monkeypatch.setattr(PointSet, "search", search_spy)
    ask_routed_job(spark, awkward.folder)
    (hits_df,) = search_results
    payloads = {
        hit.point_id: (hit.doc_id, hit.title, hit.source)
        for hit in hits_df.where("request_id = 1").collect()
    }
    assert payloads["rewritten"] == (None, "Fresh", None)
    assert payloads["resent"] == (None, "", "fox.md")
    assert payloads[""] == ("nameless", None, None)
