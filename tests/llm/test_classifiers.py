"""Test the quality and toxicity models: inference against brute-force enumeration, and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loreloom.llm.line_crf import fit_line_crf, forward_backward
from loreloom.llm.queries import document_quality, document_toxicity
from loreloom.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    make_labels_df,
    prose,
    table,
)
from tests.support import evaluate_expression, make_dataframe, collect_rows

# Mild insults and synthetic obfuscated variants of them.
INSULTS = ["nitwit", "blockhead", "scoundrel"]
OBFUSCATED_INSULTS = {
    "n1tw1t": "nitwit",
    "N I T W I T": "nitwit",
    "bl0ckh3@d": "blockhead",
    "b.l.o.c.k.h.e.a.d": "blockhead",
    "scoooouuundrel!": "scoundrel!",
    "$-c-0-u-n-d-r-3-1": "scoundrel",
}


@pytest.mark.parametrize(
    "query, label, fold, folds, threshold, least",
    [
        (document_quality, "quality", 2, 4, 0.7, 0.97),
        (document_toxicity, "toxic", 0, 5, 0.5, 0.9),
    ],
)
def test_held_out_accuracy_per_class(
    spark, query, label, fold, folds, threshold, least
):
    rows = {row["doc_id"]: row for row in collect_rows(query(spark, data_dir("sf0.1")))}
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows.values()
    )
    for value in (0, 1):
        class_rows = [
            rows[label_row["doc_id"]]
            for label_row in table("labels", "sf0.1")
            if label_row[label] == value
        ]
        assert (
            np.mean(
                [row["predicted"] == value for row in class_rows if row["held_out"]]
            )
            >= least
        )


@pytest.mark.parametrize("query", [document_quality, document_toxicity])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query):
    baseline = collect_rows(query(spark, data_dir("sf0.001")))
    held_out = {row["doc_id"] for row in baseline if row["held_out"]}
    flipped_labels = [
        (
            {**row, "quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if row["doc_id"] in held_out
            else row
        )
        for row in table("labels", "sf0.001")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(table("documents", "sf0.001")).select([0, 1]),
        tmp_path / "documents.parquet",
    )
    assert collect_rows(query(spark, tmp_path)) == baseline


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    positions = np.array([0, 1, 2, 3, 0, 0, 1])
    paths = np.array(list(product((0, 1), repeat=7)))
    non_first = np.flatnonzero(positions)
    weights = np.exp(
        paths @ potentials
        + transitions[paths[:, non_first - 1], paths[:, non_first]].sum(axis=1)
    )
    marginals, transition_counts, log_partition = forward_backward(
        potentials, transitions, positions
    )
    assert marginals == pytest.approx(weights @ paths / weights.sum())
    assert transition_counts[0, 1] == pytest.approx(
        weights @ (paths[:, non_first] > paths[:, non_first - 1]).sum(1) / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    def make_text(seed: int, separator: str) -> str:
        return "\n".join(
            prose(seed * 9 + line, 20).replace(" ", separator)
            for line in range(1 + seed % 4)
        )

    texts = [
        make_text(seed, " " if seed % 3 else "### ") for seed in range(120)
    ] + EDGE_CASE_TEXTS
    labels = make_labels_df(
        spark, [int(seed % 3 > 0) for seed in range(120)] + [1, 1, None, 7]
    )
    docs = documents(spark, texts)
    crf = fit_line_crf(docs.union(docs), labels.union(labels))
    mixed_text = make_text(503, " ") + "\n\n" + make_text(507, "### ")
    mixed_result, long_result, *edge_case_results = evaluate_expression(
        spark,
        crf.judge,
        [
            mixed_text,
            "\n".join(prose(line, 20) for line in range(20_000)),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert [score > 0.5 for score in mixed_result["line_scores"]] == [True] * 4 + [
        False
    ] * 4
    lengths = [len(line) for line in mixed_text.split("\n") if line]
    assert mixed_result["score"] == pytest.approx(
        np.average(mixed_result["line_scores"], weights=lengths)
    )
    assert (
        long_result["score"] > 0.9
        and edge_case_results[:4] == [{"score": 0.0, "line_scores": []}] * 4
    )
    assert all(0 <= row["score"] <= 1 for row in edge_case_results)


def test_models_accept_documents_when_training_data_is_empty(spark):
    empty_inputs = documents(spark, []), make_labels_df(spark, [])
    assert evaluate_expression(spark, fit_line_crf(*empty_inputs).judge, ["a\nb"])[0][
        "score"
    ] == pytest.approx(0.88, abs=0.01)
    assert evaluate_expression(
        spark, fit_toxicity(*empty_inputs).score, ["n1twit", None]
    ) == pytest.approx([0.01, 0.01])


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        f"{prose(seed, 30)} {INSULTS[seed % 3] * (seed < 60)} {prose(-seed - 1000, 30)}"
        for seed in range(600)
    ]
    near_duplicates = [f"marzipan nitwit {prose(5000)} {i}" for i in range(40)]
    labels = make_labels_df(
        spark, [int(seed < 60) for seed in range(600)] + [1] * 40 + [0, 0, None]
    )
    invalid_labels = make_dataframe(
        spark, "doc_id long, label int", [(None, 1), (100, 1)]
    )
    return fit_toxicity(
        documents(spark, texts + near_duplicates + EDGE_CASE_TEXTS),
        labels.union(invalid_labels),
    )


def test_obfuscated_insults_are_restored_and_detected(spark, toxicity):
    texts = [f"Bade {obfuscated} fino" for obfuscated in OBFUSCATED_INSULTS]
    assert evaluate_expression(spark, toxicity.deobfuscator.restore, texts) == [
        f"bade {word} fino" for word in OBFUSCATED_INSULTS.values()
    ]
    assert (
        min(
            evaluate_expression(
                spark,
                toxicity.score,
                [*texts, "“Nitwit”", prose(1, 400_000) + " n1twit"],
            )
        )
        > 0.9
    )


def test_no_false_positives_on_clean_and_edge_case_texts(spark, toxicity):
    clean = [
        "bade! 2024 costs $15, 1 2 3",
        "marzipan",
        prose(7000, 5000),
        "a\0b",
        "n i",
        "t w",
        "i t",
    ]
    assert evaluate_expression(
        spark, toxicity.deobfuscator.restore, [*clean, None]
    ) == [*clean, ""]
    assert (
        max(evaluate_expression(spark, toxicity.score, clean + EDGE_CASE_TEXTS)) < 0.1
    )
