"""Tests for the CLI and for jobs that read from the filesystem. All documents are synthetic."""

import json
import zipfile

import pytest

from loreloom.cli import build_parser, main
from loreloom.jobs import all_jobs
from loreloom.operators.embedding import QUESTION, hashing_provider
from loreloom.plans.knowledge.csv_files import convert_csv
from loreloom.plans.knowledge.explainers import explain_source
from loreloom.plans.knowledge.folder_index import ingest_folder
from loreloom.plans.knowledge.mixed_sources import ingest_mixed
from loreloom.plans.knowledge.resync import resync_folder
from loreloom.plans.media.narration import autoscript_job
from loreloom.plans.records.reviews import collect_reviews
from loreloom.plans.retrieval.questions import ask
from loreloom.streaming.collections import watch_folder
from tests.support import append_raw_rows, published, list_published_files, collect_rows


def write_files(folder, contents: dict[str, str]):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return folder


def run(*args) -> None:
    main(list(map(str, args)))


def test_cli_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in all_jobs())


def test_cli_builds_cited_prompts_from_folder_end_to_end(spark, tmp_path):
    files = {
        "deep er/tea ü.md": "Green tea steeps two minutes.",
        "prices.csv": "item,cost\n",
    }
    files |= {"x.png": "?", "y.pdf": "?"}
    folder = write_files(tmp_path / "kitchen", files)
    with zipfile.ZipFile(folder / "letter.docx", "w") as archive:
        archive.writestr(
            "word/document.xml",
            '<d xmlns="w"><p><t>Dear </t><t>cook</t></p><p><t>Bye</t></p></d>',
        )
    question = "How long green tea steeps?"
    vector = hashing_provider(32)([question], QUESTION)[0].tolist()
    request = dict(
        request_id=1,
        collection_name="kitchen",
        question=question,
        question_vector=vector,
        ext=".md",
    )
    data_dir = append_raw_rows(tmp_path, "ask_requests", [request])
    store_dir = tmp_path / "store"

    for _ in range(2):
        run(
            "ingest_folder",
            "--input-folder",
            folder,
            "--store-dir",
            store_dir,
            "--provider",
            "hashing?dim=16",
        )
    in_place_args = (
        "--data-dir",
        data_dir,
        "--store-dir",
        store_dir,
        "--output-dir",
        store_dir,
    )
    run("model_embedding_job", *in_place_args, "--provider", "hashing?dim=32")
    run("compact_store", "--store-dir", store_dir, "--result-dir", tmp_path / "sizes")
    run(
        "ask_cited_job",
        "--data-dir",
        data_dir,
        "--store-dir",
        store_dir,
        "--result-dir",
        tmp_path / "prompts",
    )

    assert published(spark, tmp_path, "sizes") == [
        dict(collection_name="kitchen", dim=32, points=3)
    ]
    assert published(spark, tmp_path, "prompts")[0]["prompt"].endswith(
        "[1] Green tea steeps two minutes."
    )
    assert "Dear cook\nBye" in [
        point["text"] for point in published(spark, store_dir, "points")
    ]
    quarantined = {
        row["path"]: row["reasons"]
        for row in published(spark, store_dir, "quarantine/files")
    }
    assert quarantined == {"x.png": ["unsupported"], "y.pdf": ["unreadable"]}


def test_ingest_folder_indexes_or_quarantines_every_file(spark, tmp_path):
    files = {
        name: name
        for name in (
            "a.md",
            "_index.md",
            "_posts/.deep/b.md",
            ".notes.txt",
            "100% [a]*:.md",
        )
    }
    folder = write_files(
        tmp_path / "site",
        files | {"_x.pdf": "?", ".empty": "", "t.csv": "h\n1\n2\n3\n"},
    )
    with open(folder / "sparse.md", "wb") as oversized_file:
        oversized_file.truncate(3 << 30)
    points_df = ingest_folder(spark, folder, tmp_path / "store", max_records=1)
    assert {point.text for point in points_df.collect()} == {*files, "h\n1\n"}
    quarantined = {
        row["path"]: bool(row["error"])
        for row in published(spark, tmp_path / "store", "quarantine/files")
    }
    assert quarantined == {"_x.pdf": True, ".empty": False, "sparse.md": True}
    assert (
        published(spark, tmp_path / "store", "reports/folders")[0]["csv_records_cut"]
        == 2
    )
    untruncated_df = ingest_folder(
        spark, folder / "t.csv", tmp_path / "store", max_records=0
    )
    assert [point.text for point in untruncated_df.collect()] == ["h\n1\n2\n3\n"]


def logging_provider(log: str):
    embedder = hashing_provider(64)

    def embed_and_log(texts: list[str], role: str):
        with open(log, "a") as log_file:
            log_file.writelines(f"{text}\n" for text in texts if role != QUESTION)
        return embedder(texts, role)

    return embed_and_log


def test_resync_embeds_only_new_text_and_ask_excludes_stale_content(spark, tmp_path):
    def resync(version: str, files: dict) -> dict:
        options = {
            "collection": "notes",
            "provider": f"{__name__}:logging_provider?log={tmp_path}/log",
            "reader": make_reader,
        }
        changes_df = resync_folder(
            spark, write_files(tmp_path / version, files), tmp_path / "store", **options
        )
        return {row.source: (row.action, row.embedded) for row in changes_df.collect()}

    def make_reader():
        return lambda suffix, content: content and {
            "page_texts": [content.decode("ascii")]
        }

    def get_answers() -> list[dict]:
        return collect_rows(
            ask(
                spark,
                ["The vault code?", "Tea steeps how long?"],
                "notes",
                tmp_path / "store",
            ).orderBy("request_id")
        )

    old = {
        "a.md": "The vault code is nine.",
        "b.md": "Moved text.",
        "c.md": "Tea steeps two minutes.",
        "d.pdf": "Paper.",
    }
    new = {
        "e.md": "Moved text.",
        "c.md": "Tea steeps three minutes.",
        "d.pdf": "unreadable é",
    }
    resync("old", old)
    assert [row["answer"] for row in get_answers()] == [old["a.md"], old["c.md"]]
    retired = dict.fromkeys(["a.md", "b.md"], ("retire", False))
    assert resync("new", new) == retired | {
        "c.md": ("replace", True),
        "d.pdf": ("keep", False),
        "e.md": ("add", False),
    }
    assert resync("new", {}) == dict.fromkeys(new, ("keep", False))
    assert sorted((tmp_path / "log").read_text().splitlines()) == sorted(
        [*old.values(), new["c.md"]]
    )
    vault_row, tea_row = get_answers()
    assert (
        "nine" not in vault_row["prompt"]
        and (tea_row["route"], tea_row["answer"]) == ("kb", new["c.md"])
        and "c.md" in tea_row["sources"]
    )


def test_autoscript_accepts_audience_and_tone_and_reports_unread_frames(
    spark, tmp_path
):
    texts = ["open the settings page", "quit everything now"]
    append_raw_rows(
        tmp_path,
        "screen_lines",
        [dict(media_id=1, frame_path=text, text=text) for text in texts],
    )
    data_dir = append_raw_rows(tmp_path, "media_files", [dict(media_id=1)])
    for max_frames, expected_report in ((1, [dict(media_id=1, frames_cut=1)]), (0, [])):
        (row,) = collect_rows(
            autoscript_job(
                spark,
                data_dir,
                tmp_path / "out",
                max_frames=max_frames,
                audience="cooks",
                tone="",
            )
        )
        assert row["script"].startswith(
            "Clip for cooks: here’s a fast, practical walkthrough.\n"
        )
        assert (
            row["outline"],
            published(spark, tmp_path / "out", "reports/unread_frames"),
        ) == (texts[: max_frames or 2], expected_report)


def test_cli_parses_typed_options(spark, tmp_path):
    data_dir = append_raw_rows(
        tmp_path,
        "documents",
        [dict(doc_id=1, text="project a.c"), dict(doc_id=2, text="abc")],
    )
    run(
        "sensitive_scan",
        "--data-dir",
        data_dir,
        "--extra-terms",
        '["a.c"]',
        "--result-dir",
        tmp_path / "found",
    )
    assert published(spark, tmp_path, "found") == [dict(doc_id=1, kinds=["extra"])]


def test_watch_folder_indexes_new_and_modified_files(spark, tmp_path):
    folder = write_files(tmp_path / "inbox", {"a.txt": "first", "skipped.csv": "a,b"})
    watch_folder(spark, folder, tmp_path / "store")
    points_df = watch_folder(
        spark, write_files(folder, {"sub/b.md": "second"}), tmp_path / "store"
    )
    assert sorted(map(tuple, points_df.select("folder", "text").collect())) == [
        ("inbox", "first"),
        ("inbox", "second"),
    ]
    points_df = watch_folder(
        spark,
        write_files(folder, {"a.txt": "edited", "_c.md": "third"}),
        tmp_path / "store",
    )
    assert sorted(point.text for point in points_df.collect()) == [
        "edited",
        "second",
        "third",
    ]


def test_ingest_mixed_reads_pdf_text_and_url_sources(spark, tmp_path):
    def make_reader():
        return lambda suffix, content: {"page_texts": [content.decode()]}

    feed = '{"text": "note"}\nbroken\n{"url": "u"}\n{"url": "unfetched"}'
    folder = write_files(
        tmp_path / "in", {"a.PDF": "paper", "sub/b.pdf": "too deep", "feed.jsonl": feed}
    )
    pages_dir = append_raw_rows(
        tmp_path, "kb_files", [dict(file_id=1, url="u", content=b"<p>page</p>")]
    )
    options = {"pages_dir": pages_dir, "reader": make_reader}
    chunks_df = ingest_mixed(
        spark, folder, folder / "feed.jsonl", "docs", tmp_path / "store", **options
    )
    assert dict(chunks_df.select("type", "text").collect()) == {
        "pdf": "paper",
        "text": "note",
        "url": "page",
    }


@pytest.mark.parametrize("shared_header", [False, True])
def test_convert_csv_is_idempotent(spark, tmp_path, shared_header):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": 'id,note\n007," a ""b"""\n', "sub/b.csv": "id,note\r\n8,\r\n"},
    )
    for _ in range(2):
        convert_csv(
            spark, "nightly", folder, tmp_path / "out", shared_header=shared_header
        )
    paths = list_published_files(spark, tmp_path / "out", "nightly")
    lines = sorted(line for path in paths for line in path.read_text().splitlines())
    assert list(map(json.loads, lines)) == [
        {"id": "007", "note": ' a "b"'},
        {"id": "8"},
    ]


@pytest.mark.parametrize(
    "visible", [[], ["a.csv", "sub/b_c.csv", "_day=1/d.csv", "_metadata/e.csv"]]
)
def test_convert_csv_with_shared_header_converts_visible_and_hidden_files_once(
    spark, tmp_path, visible
):
    names = [
        *visible,
        "_old.csv",
        ".draft.csv",
        "_archive/f.csv",
        "sub/.cache/g.csv",
        "_metadata.csv",
    ]
    folder = write_files(tmp_path / "in", {name: f"name\n{name}\n" for name in names})
    lines_df = convert_csv(
        spark, "nightly", folder, tmp_path / "out", shared_header=True
    )
    assert sorted(
        json.loads(row["value"])["name"] for row in collect_rows(lines_df)
    ) == sorted(names)


def test_collect_reviews_reads_directory_tree(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {"c/train/pos/1_8.txt": "Fine.", "c/train/urls_pos.txt": "u0\nu1\n"},
    )
    (review,) = collect_rows(collect_reviews(spark, folder, tmp_path / "out"))
    assert tuple(review.values()) == (
        0,
        "1",
        8,
        "Fine.",
        "Positive",
        "Train",
        "c/train/pos/1_8.txt",
        "u1",
    )


def test_explain_source_accepts_either_path_or_url(spark, tmp_path):
    path = write_files(tmp_path, {"tool.py": "print(1)"}) / "tool.py"
    pages_dir = append_raw_rows(
        tmp_path, "kb_files", [dict(file_id=1, url="u", content=b"saved page")]
    )
    (script,) = collect_rows(
        explain_source(
            spark, tmp_path / "out", path=path, mode="script", style={"tone": "witty"}
        )
    )
    (story,) = collect_rows(
        explain_source(spark, tmp_path / "out", url="u", pages_dir=pages_dir)
    )
    assert all(part in script["prompt"] for part in ("script", "witty", "print(1)"))
    assert (script["safe_name"], story["text"]) == (
        "Explainer_for_toolpy",
        "saved page",
    )
    with pytest.raises(ValueError, match="exactly one"):
        explain_source(spark, tmp_path / "out", path=path, url="u")
