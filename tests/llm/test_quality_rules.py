"""Test rule counts against a plain Python reference, and the statistical guarantee of the calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loreloom.llm.quality_rules import (
    apply_quality_rules,
    binomial_tail,
    calibrate,
    text_counts,
)
from loreloom.llm.queries import document_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    make_labels_df,
    prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def counted(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return dict(
        doc_id=doc_id,
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=sum(character in "#*$%&|<>" for character in text or ""),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeat_words,
        base_failed=len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_edge_case_counts_and_no_cutoffs_without_labels(spark, capsys):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        prose(2) + "#" * 999,
        *(" ".join(rng.choices("abC", k=12)) for _ in range(30)),
    ]
    ids = [None, 1, *range(1, len(texts) - 1)]
    docs_df = documents(spark, texts, ids, ["words", "stratum", "kept"]).withColumn(
        "lang", F.lit(None)
    )
    expected = [
        row | {"kept": not row["base_failed"]} for row in map(counted, ids, texts)
    ]
    assert_same_rows(
        collect_rows(apply_quality_rules(docs_df, make_labels_df(spark, []))), expected
    )
    assert (
        collect_rows(apply_quality_rules(docs_df.limit(0), make_labels_df(spark, [1])))
        == []
    )
    text_counts(docs_df).explain()
    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython"} & set(
        capsys.readouterr().out.split()
    )


def test_binomial_tail_matches_exact_values(spark):
    cases = [(0, 59), (3, 10), (10, 10), (900, 20_000)]
    actual = (
        make_dataframe(spark, "k long, n long", cases)
        .select(binomial_tail(F.col("k"), F.col("n"), 0.05))
        .collect()
    )
    expected = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(
        list(map(float, expected)), rel=1e-9
    )


def test_per_stratum_cutoffs_bound_false_rejection_rate(spark):
    rng = random.Random(0)
    strata = [("low", 0, 6000), ("high", 50, 6000), ("scarce", 0, 60)]
    rows = [
        (name, rng.gauss(mean + 3 * (i % 2), 1), 1 - i % 2)
        for name, mean, size in strata
        for i in range(size)
    ]
    counts_df = make_dataframe(
        spark,
        "doc_id long, stratum string, value double",
        [(i, *row[:2]) for i, row in enumerate(rows)],
    )
    labels_df = make_labels_df(spark, [label for *_, label in rows])

    def compute_false_rejection_rates(max_rate: float) -> dict:
        cutoff_rows = collect_rows(
            calibrate(counts_df, labels_df, {"value": F.col("value")}, max_rate, 0.05)
        )
        assert all(row["p_value"] <= 0.05 / len(strata) for row in cutoff_rows)
        return {
            row["stratum"]: math.erfc(row["cutoffs"]["value"] % 50 / math.sqrt(2)) / 2
            for row in cutoff_rows
        }

    lenient = compute_false_rejection_rates(0.1)
    strict = compute_false_rejection_rates(0.01)
    assert lenient.keys() == strict.keys() == {"low", "high"}
    assert all(strict[name] <= 0.01 < lenient[name] <= 0.1 for name in strict)


def test_document_rule_verdicts_match_reference_and_labels(spark):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(document_rule_verdicts(spark, data_dir("sf0.1")))
    }
    assert_same_rows(
        rows_by_id.values(),
        [counted(doc["doc_id"], doc["text"]) for doc in table("documents", "sf0.1")],
    )
    labeled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in table("labels", "sf0.1")
    ]
    confusion = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert (
        confusion[1, False] < 0.05 * confusion[1, True]
        and confusion[0, True] < 0.2 * confusion[0, False]
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
