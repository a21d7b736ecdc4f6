"""Tests for jobs that train a model or call a user-supplied one. Models, replies and recognized text are synthetic."""

import os
import random
from pathlib import Path

import pytest

from loreloom.operators import inference
from loreloom.operators.language_models import LanguageModel
from loreloom.plans.knowledge.extraction import other_format_extraction
from loreloom.plans.media.recognition import (
    backfilled_lines,
    backfilled_segments,
    media_recognition_backfill,
)
from loreloom.plans.records.generation import generate, generated_summary_job
from loreloom.plans.records.sentiment import review_sentiment_model
from loreloom.sources.workspace import Workspace
from tests.support import append_raw_rows, make_dataframe, published, collect_rows


def test_sentiment_is_accurate_on_held_out_reviews(spark):
    predictions = collect_rows(
        review_sentiment_model(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))
    )
    held_out = [row for row in predictions if "/unsup/" not in row["path"]]
    correct = [
        row
        for row in held_out
        if ("/pos/" in row["path"]) == (row["sentiment"] == "Positive")
    ]
    assert all("/test/" in row["path"] for row in held_out)
    assert len(correct) >= 0.85 * len(held_out) > 0


@pytest.mark.parametrize("labels", [("pos", "neg", "neg"), ("pos",)])
def test_sentiment_depends_only_on_text(spark, tmp_path, labels):
    rng = random.Random(1)
    word_by_label = {"pos": "superb", "neg": "dreary"}
    train_files = {
        f"c/train/{label}/{i}_5.txt": f"a {word_by_label[label]} film {rng.random()}"
        for i, label in enumerate(labels * 20)
    }
    eval_files = {
        "c/test/pos/0_9.txt": "Superb!",
        "d/test/neg/1_1.txt": "Superb!",
        "c/train/unsup/2_0.txt": "so dreary",
    }
    eval_files |= {
        "c/test/unsup/3_0.txt": "",
        "c/test/pos/4_9.txt": None,
        "c/README": "superb",
    }
    append_raw_rows(
        tmp_path,
        "review_files",
        [
            dict(path=path, content=text)
            for path, text in (train_files | eval_files).items()
        ],
    )
    scores = {
        path: score
        for path, score, _ in review_sentiment_model(spark, tmp_path).collect()
    }
    pos_score, same_text_score, neg_score, empty_score = (
        scores.pop(path) for path in list(eval_files)[:4]
    )
    assert scores == {} and pos_score == same_text_score and empty_score == 0.5
    assert (
        neg_score < 0.1 < 0.9 < pos_score
        if "neg" in labels
        else neg_score == pos_score == 0.5
    )


def test_generation_falls_back_and_rerun_retries_only_failed_prompts(spark, tmp_path):
    def load_flaky_model():
        return lambda instructions, prompt: {"fine": "first reply", "mute": " "}[prompt]

    def load_healthy_model():
        return lambda instructions, prompt: "second reply"

    prompts = ["fine", "fine", "mute", "down", None]
    rows = [
        ("answer", i, "be brief", prompt, "fallback")
        for i, prompt in enumerate(prompts)
    ]
    tasks_df = make_dataframe(
        spark,
        "task string, item_id long, instructions string, prompt string, fallback string",
        rows,
    )
    first_run = collect_rows(
        generate(
            tasks_df,
            Workspace(spark, tmp_path),
            LanguageModel(load_flaky_model, "a", 1),
        ).orderBy("item_id")
    )
    second_run = collect_rows(
        generate(
            tasks_df, Workspace(spark, tmp_path), LanguageModel(load_healthy_model, "a")
        ).orderBy("item_id")
    )
    assert [row["origin"] for row in first_run] == ["model"] * 2 + ["fallback"] * 3
    assert [row["error"] for row in first_run[2:]] == [
        "empty reply",
        "KeyError: 'down'",
        None,
    ]
    assert [row["text"] for row in second_run] == ["first reply"] * 2 + [
        "second reply"
    ] * 2 + ["fallback"]
    new_model_run = collect_rows(
        generate(
            tasks_df, Workspace(spark, tmp_path), LanguageModel(load_healthy_model, "b")
        )
    )
    assert {row["text"] for row in new_model_run} == {"second reply", "fallback"}
    with pytest.raises(ValueError, match="model_id"):
        LanguageModel(load_healthy_model)


def test_summaries_fall_back_from_json_to_text_to_rule(spark, tmp_path):
    json_replies = {"full": ' {"tldr": "t", "bullets": ["b"], "voiceover": "v"}'}
    json_replies |= {"typed": '{"tldr": 1, "bullets": ["b", 2]}', "list": "[]"}
    text_replies = {"list": "- one\n• two", "blank": " "}
    titles = ["full", "typed", "list", "blank", "down", None]
    records = [
        dict(record_id=i, poc_key="k", title=title, goal="g", fixes=[None, "f"])
        for i, title in enumerate(titles)
    ]
    models = {
        "json_model": LanguageModel(
            lambda: lambda _, prompt: json_replies[prompt.split("\n")[0]],
            "json",
            attempts=1,
        ),
        "text_model": LanguageModel(
            lambda: lambda _, prompt: text_replies[prompt.split("\n")[1]],
            "text",
            attempts=1,
        ),
    }
    summaries_df = generated_summary_job(
        spark,
        append_raw_rows(tmp_path, "poc_records", records),
        tmp_path / "out",
        **models,
    )
    rows = collect_rows(summaries_df.orderBy("record_id"))
    assert [
        (row["reply"], row["method"], row["tldr"], row["bullets"][:1]) for row in rows
    ] == [
        (json_replies["full"], "json", "t", ["b"]),
        (json_replies["typed"], "json", "", []),
        (text_replies["list"], "model", "one", ["two"]),
        (" ", "model", "Summary unavailable.", []),
        (None, "rule", "down", ["Goal: g"]),
    ]
    assert rows[0]["prompt"].startswith(
        "Summarize concisely:\nfull\ng\nSteps: \nIssues: \nFixes: ; f\nOutcome: \nReturn"
    )
    assert len(published(spark, tmp_path / "out", "model_replies")) == 5 + 3
    pages = published(spark, tmp_path / "out", "generated_summaries")
    assert all(f"**TL;DR:** {row['tldr']}\n" in row["markdown"] for row in pages)


def test_extractors_are_selected_by_file_extension(spark, tmp_path):
    contents = {
        "a.REV": b"olleh",
        "b.py": b"\xff",
        "c.png": b"x",
        "d.rev": None,
        "e.txt": b"known",
        "f.ini": b"\xe9",
    }
    append_raw_rows(
        tmp_path,
        "kb_files",
        [
            dict(file_id=i, path=p, content=c)
            for i, (p, c) in enumerate(contents.items())
        ],
    )
    extractors = {
        ".rev": lambda: lambda content: content[::-1].decode(),
        ".ini": "text?encoding=latin-1",
    }
    extracted_df = (
        other_format_extraction(spark, tmp_path, extractors=extractors)
        .orderBy("path")
        .select("status", "text")
    )
    expected = [
        ("ok", "hello"),
        ("failed", None),
        ("no_extractor", None),
        ("unreadable", None),
        ("ok", "é"),
    ]
    assert list(map(tuple, extracted_df.collect())) == expected


def test_backfill_skips_already_processed_media_and_retries_failures(spark, tmp_path):
    def load_flaky_transcriber():
        return lambda path, duration: {
            "talk": [dict(start_s=0.0, end_s=1.0, text="first")],
            "silent": [],
        }[path]

    def load_healthy_transcriber():
        return lambda path, duration: [dict(start_s=0.0, end_s=1.0, text="second")]

    def load_ocr_model():
        return lambda path, duration: [
            dict(
                frame_path="f", line_no=1, t0=0.0, t1=1.0, bbox=[1, 2, 3, 4], text=path
            )
        ]

    names = ["known", "talk", "silent", "broken"]
    kinds = {"talk": "video"}
    files = [
        dict(media_id=i, path=name, kind=kinds.get(name, "audio"))
        for i, name in enumerate(names)
    ]
    append_raw_rows(tmp_path, "media_files", files)
    append_raw_rows(
        tmp_path,
        "speech_segments",
        [dict(media_id=0, seg_no=0), dict(media_id=1, seg_no=0, track="en")],
    )
    append_raw_rows(tmp_path, "screen_lines", [])

    def run_backfill(**options):
        result_df = media_recognition_backfill(
            spark, tmp_path, tmp_path / "out", commits=2, **options
        )
        return [
            row["status"] for row in collect_rows(result_df.orderBy("task", "media_id"))
        ]

    assert run_backfill(speech=load_flaky_transcriber) == [
        "pending",
        "done",
        "done",
        "failed",
    ]
    assert (
        run_backfill(speech=load_healthy_transcriber, screen=load_ocr_model)
        == ["done"] * 4
    )
    workspace = Workspace(spark, tmp_path / "out")
    assert dict(
        backfilled_segments(workspace).select("media_id", "text").collect()
    ) == {1: "first", 3: "second"}
    assert dict(backfilled_lines(workspace).select("media_id", "text").collect()) == {
        1: "talk"
    }


def test_interrupted_run_loses_only_uncommitted_batch(spark, tmp_path):
    processed_batches = []

    def process_batch(batch_df):
        if len(processed_batches) == 1:
            processed_batches.append([])
            raise OSError("stopped by the test")
        processed_batches.append([row.id for row in batch_df.collect()])
        return batch_df

    def run():
        table = Workspace(spark, tmp_path).table("done", "id long", ["id"])
        return inference.compute_missing(
            table, spark.range(20), ["id"], process_batch, commits=2
        )

    with pytest.raises(OSError):
        run()
    assert run().count() == 20
    assert processed_batches[0] and sorted(sum(processed_batches, [])) == list(
        range(20)
    )
