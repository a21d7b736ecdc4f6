"""Test language model scores against count-based reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loreloom.llm.ppm import END, START, ppm_scores
from loreloom.llm.queries import document_likelihoods
from loreloom.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    documents,
    lower,
    prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


class ReferencePPMModel:
    """Reference PPM model (escape method C with exclusion) that processes one byte at a time."""

    def __init__(self, texts, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][byte] += 1

    def steps(self, text):
        data = bytes([START] * self.order) + lower(text).encode() + bytes([END])
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def chance(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded |= set(counts)
        return probability / (256 - len(excluded))

    def score(self, text) -> float:
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def unigram_rows(texts: list[tuple], train_texts: list) -> list[dict]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    total, rows = counts.total(), []
    for doc_id, text in texts:
        freqs = [counts[token] for token in [*split_words(lower(text)), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in freqs
        )
        rows.append(
            dict(
                doc_id=doc_id,
                n_tokens=len(freqs),
                n_known=sum(map(bool, freqs)),
                train_tokens=total,
                base_score=score,
            )
        )
    return rows


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePPMModel([prose(1)], 3)
    assert [
        sum(model.chance(context, byte) for byte in range(256))
        for context in (b" ba", b"zzz")
    ] == pytest.approx([1, 1])


@pytest.mark.parametrize("order, head_rows", [(0, 1000), (2, 0), (6, 200)])
def test_edge_case_and_duplicate_row_scores_match_reference_for_any_join_strategy(
    spark, order, head_rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        *EDGE_CASE_TEXTS,
        prose(30, 5000),
    ]
    ids = [None, *range(1, len(texts) - 3), 3, 3, 4]
    train_texts = [text for doc_id, text in zip(ids, texts) if doc_id and doc_id % 3]
    docs = documents(spark, texts, ids)
    is_train = F.col("doc_id") % 3 > 0
    model = ReferencePPMModel(train_texts, order)
    actual = sorted(
        row["score"]
        for row in collect_rows(ppm_scores(docs, is_train, order, head_rows))
    )
    assert actual == pytest.approx(sorted(map(model.score, texts)))
    assert_same_rows(
        collect_rows(unigram_scores(docs, is_train, head_rows)),
        unigram_rows(list(zip(ids, texts)), train_texts),
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = collect_rows(ppm_scores(documents(spark, ["abc"]), F.lit(False)))
    assert row["bits_per_byte"] == pytest.approx(8)
    empty_df = documents(spark, [])
    assert (
        collect_rows(ppm_scores(empty_df, F.lit(True)))
        == collect_rows(unigram_scores(empty_df, F.lit(True)))
        == []
    )


def test_invalid_utf8_is_scored_as_replacement_character(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(x'61ff')), (2, 'a\ufffd') AS docs(doc_id, text)"
    )
    assert (
        len(
            {
                row["score"]
                for row in collect_rows(ppm_scores(docs, F.col("doc_id") == 1))
            }
        )
        == 1
    )


def test_document_likelihoods_match_reference(spark):
    texts = [(doc["doc_id"], doc["text"]) for doc in table("documents", "sf0.001")]
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in texts
    }
    train_texts = [text for doc_id, text in texts if not held_out[doc_id]]
    model = ReferencePPMModel(train_texts, 5)
    expected = [
        row | {"held_out": held_out[doc_id], "score": model.score(text)}
        for row, (doc_id, text) in zip(unigram_rows(texts, train_texts), texts)
    ]
    assert_same_rows(
        collect_rows(document_likelihoods(spark, data_dir("sf0.001"))), expected
    )
