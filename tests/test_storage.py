"""Tests for versioned outputs, keyed tables and the collection store."""

from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loreloom.plans.knowledge.articles import markdown_article_ingest_job
from loreloom.plans.knowledge.folder_index import folder_ingest_job
from loreloom.plans.retrieval.collections import point_upsert_job
from loreloom.sources.collections import CollectionStore, open_points
from loreloom.sources.datasets import CSV, Dataset, EmptyOutputError, KeyedTable
from loreloom.sources.workspace import Workspace
from tests.support import (
    DEFAULT_TIMESTAMP,
    append_raw_rows,
    make_dataframe,
    published,
    list_published_files,
    collect_rows,
)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "out put")


def test_failed_or_empty_write_preserves_current_version(spark, workspace):
    workspace.publish("numbers", spark.range(5))
    workspace.dataset("numbers").write(spark.range(2), allow_empty=False)
    with pytest.raises(PySparkException):
        workspace.publish(
            "numbers", spark.range(9).select((1 / (F.col("id") - 8)).alias("id"))
        )
    with pytest.raises(EmptyOutputError):
        workspace.dataset("numbers").write(
            spark.range(9).where("id > 9"), allow_empty=False
        )
    assert sorted(row["id"] for row in published(spark, workspace.root, "numbers")) == [
        0,
        1,
    ]


def test_csv_round_trips_special_characters(spark, workspace):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(' \n\r\t\0",\\#😀', repeat=length)
    ]
    written_df = workspace.publish(
        "texts", make_dataframe(spark, "text string", [(text,) for text in texts]), CSV
    )
    assert sorted(row["text"] for row in collect_rows(written_df)) == sorted(texts)


def test_file_names_are_escaped_to_prevent_path_traversal(spark, workspace):
    files_df = make_dataframe(
        spark, "name string, text string", [("a.txt", "é\n"), ("up/../../b", "")]
    )
    workspace.publish_files("files", files_df, F.col("name"), "text")
    actual = {
        path.name: path.read_text()
        for path in list_published_files(spark, workspace.root, "files")
    }
    assert actual == {"a.txt": "é\n", "up%2F..%2F..%2Fb": ""}


def test_upserts_auto_compact_and_skip_replayed_batches(spark, workspace, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_WIDTH", 2)
    schema = "key int, age int, batch int"

    def open_table():
        return workspace.table("rows", schema, ["key"], ["age"])

    assert open_table().read().collect() == []
    for batch, age in enumerate([5, 9, 9, 1, 2]):
        open_table().upsert(
            make_dataframe(spark, schema, [(0, age, batch), (batch + 1, 0, batch)]),
            f"batch.{batch}",
        )
    open_table().upsert(make_dataframe(spark, schema, [(0, 99, 99)]), "batch.0")
    expected = [(0, 9, 2)] + [(batch + 1, 0, batch) for batch in range(5)]
    assert len(open_table().dataset.current) == 2
    assert sorted(map(tuple, open_table().read().collect())) == expected
    open_table().compact()
    assert len(open_table().dataset.current) == 1
    assert sorted(map(tuple, open_table().read().collect())) == expected


def test_opening_dataset_lists_only_required_commit_markers(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(Dataset, "PAGE", 3)
    for first_version in [1] * 10 + [11] * 20 + [31]:
        workspace.dataset("rows").publish(lambda output_dir: None, first_version)
    reopened = workspace.dataset("rows")
    assert [version.number for version in reopened.current] == [10, 30, 31]
    assert len(reopened.history) == 8


def chunks(spark, collection="notes", **texts):
    rows = [(collection, *item) for item in texts.items()]
    return make_dataframe(
        spark, "collection_name string, point_id string, text string", rows
    )


def stored(spark, workspace) -> dict:
    points_df = open_points(spark, "", workspace.root).rows
    return {
        row["point_id"]: (row["text"], len(row["vector"]))
        for row in collect_rows(points_df)
    }


def test_indexing_embeds_only_changed_chunks_and_quarantines_missing_vectors(
    spark, workspace
):
    CollectionStore(workspace).index(
        chunks(spark, a="same", b="old", c="kept"), "hashing?dim=4"
    )
    store = CollectionStore(workspace)
    store.index(chunks(spark, a="same", b="new", c=None), "hashing?dim=4")
    assert stored(spark, workspace) == {
        "a": ("same", 4),
        "b": ("new", 4),
        "c": ("kept", 4),
    }
    last_write_df = store.table.dataset.read(versions=store.table.dataset.history[-1:])
    assert {row["point_id"] for row in collect_rows(last_write_df)} == {"b", "c"}
    assert [
        row["point_id"]
        for row in published(spark, workspace.root, "quarantine/embeddings")
    ] == ["c"]


def test_dimension_mismatch_raises_unless_collection_is_recreated(spark, workspace):
    CollectionStore(workspace).index(
        chunks(spark, a="a", b="b").union(chunks(spark, "other", z="z")),
        "hashing?dim=4",
    )
    with pytest.raises(ValueError, match="'notes' has 4 dimensions"):
        CollectionStore(workspace).index(chunks(spark, a="a", y="y"), "hashing?dim=6")
    assert stored(spark, workspace) == {"a": ("a", 4), "b": ("b", 4), "z": ("z", 4)}

    CollectionStore(workspace).index(
        chunks(spark, a="a"), "hashing?dim=6", recreate=True
    )
    assert stored(spark, workspace) == {"a": ("a", 6), "z": ("z", 4)}
    CollectionStore(workspace).index(
        chunks(spark, c="c"), "hashing?dim=4", recreate=True
    )
    assert stored(spark, workspace) == {"c": ("c", 4), "z": ("z", 4)}


def test_compaction_keeps_latest_valid_row_per_point(spark, workspace, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MERGE_WIDTH", 2)
    store = CollectionStore(workspace)
    schema = "collection_name string, point_id string, write_seq long, text string, vector array<float>"
    store.upsert(make_dataframe(spark, schema, [("mixed", "m", 2, "new", [1, 1, 1])]))
    store.upsert(make_dataframe(spark, schema, [("mixed", "m", 1, "old", [1, 1])]))
    store.index(chunks(spark, a="kept"), "hashing?dim=4")
    store.index(chunks(spark, a=None), "hashing?dim=4")
    store.table.compact()
    assert sorted(point["text"] for point in collect_rows(store.points().rows)) == [
        "kept",
        "new",
    ]


def test_search_pushes_collection_filter_down_to_vector_and_payload_scans(
    spark, workspace, capsys
):
    store = CollectionStore(workspace)
    store.index(
        chunks(spark, a="a").union(chunks(spark, "other", z="z")), "hashing?dim=2"
    )
    queries_df = make_dataframe(
        spark,
        "query int, collection_name string, k int, vector array<float>",
        [(1, "notes", 9, [1, 1])],
    )
    hits_df = store.points().search(queries_df, "query", payload=["text"])
    hits_df.explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(collection_name,notes)") == 2
    assert [hit["text"] for hit in collect_rows(hits_df)] == ["a"]


def test_interleaved_ingests_and_upserts_do_not_lose_updates(
    spark, workspace, tmp_path
):
    def ingest(text: str, days: int) -> str:
        file = dict(
            file_id=days,
            path="a.md",
            content=text.encode(),
            modified_at=DEFAULT_TIMESTAMP + timedelta(days),
        )
        (point,) = collect_rows(
            folder_ingest_job(
                spark,
                append_raw_rows(tmp_path / text, "kb_files", [file]),
                workspace.root,
            )
        )
        assert (
            (point["text"], len(point["vector"]))
            == stored(spark, workspace)[point["point_id"]]
            == (text, 256)
        )
        return point["point_id"]

    def upsert(start_seq: int, *point_ids: str) -> None:
        writes = [
            dict(write_seq=start_seq + i, point_id=point_id, vector=[1, 2], text="sent")
            for i, point_id in enumerate(point_ids)
        ]
        point_upsert_job(
            spark,
            append_raw_rows(tmp_path / "writes", "point_writes", writes),
            workspace.root,
        )

    chunk_id = ingest("first", 5)
    upsert(10, chunk_id, "other")
    assert stored(spark, workspace) == {chunk_id: ("sent", 2), "other": ("sent", 2)}
    ingest("edited", 6)
    ingest("restored", 1)
    upsert(10, chunk_id)
    assert stored(spark, workspace)[chunk_id] == ("restored", 256)
    upsert(20, chunk_id)
    assert stored(spark, workspace) == {chunk_id: ("sent", 2), "other": ("sent", 2)}


def test_stale_chunks_of_shortened_article_stay_deleted_after_compaction(
    spark, workspace, tmp_path
):
    for version, word_count in enumerate([3000, 5]):
        file = dict(file_id=version, path="a.md", content=b"word " * word_count)
        markdown_article_ingest_job(
            spark, append_raw_rows(tmp_path, "kb_files", [file]), workspace.root
        )
        assert len(stored(spark, workspace)) == (3, 1)[version]
    CollectionStore(workspace).table.compact()
    assert len(stored(spark, workspace)) == 1


def test_key_lookup_pushes_down_bucket_filter(spark, workspace, capsys):
    table = workspace.table("rows", "id long", ["id"], bucketed=True)
    for start in (0, 500):
        table.upsert(spark.range(start, 1000))
    matched_df = table.read(matching=spark.range(499, 501))
    matched_df.explain("formatted")
    assert "In(_bucket, [" in capsys.readouterr().out
    assert sorted(map(tuple, matched_df.collect())) == [(499,), (500,)]


def test_opening_missing_store_raises(spark, workspace):
    with pytest.raises(FileNotFoundError):
        open_points(spark, "", workspace.root)


def test_default_workspace_root_is_under_checkpoint_dir(spark):
    assert Path(Workspace(spark).root).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
