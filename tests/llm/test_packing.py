"""Test sequence packing against a sequential best-fit decreasing baseline."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from loreloom.cli import main
from loreloom.llm.byte_pairs import BytePairEncoder
from loreloom.llm.packing import assemble_sequences, tokenize_and_split, pack_sequences
from loreloom.llm.queries import JOBS, packed_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, TOKENIZERS, data_dir, documents, table
from tests.support import append_raw_rows, make_dataframe, published, collect_rows


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(TOKENIZERS / "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1 + 1.01 * best_fit_decreasing(
        [row["length"] for row in rows], capacity
    )


def expected_pieces(encoder, texts: dict, capacity: int) -> dict:
    pieces = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        pieces |= {
            (doc_id, i // capacity, i): ids[i : i + capacity].tobytes()
            for i in range(0, len(ids), capacity)
        }
    return pieces


@pytest.mark.parametrize(
    "lengths",
    [
        [7] * 3000,
        [51] * 40 + [1] * 2000,
        random.Random(0).choices(range(1, 101), k=2000),
    ],
)
def test_packing_is_efficient_across_length_distributions(spark, lengths):
    rows = collect_rows(
        pack_sequences(make_dataframe(spark, "length int", zip(lengths)), 100)
    )
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert_well_packed(rows, 100)


def test_uses_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    pieces = make_dataframe(spark, "length int", zip([60, 70, 80, 25, None, 0, 101]))
    rows = collect_rows(
        pack_sequences(
            pieces.selectExpr(
                "*", "'x' AS offset", "'kept' AS row", "1 AS piece", "2 AS size"
            ),
            100,
        )
    )
    assignments = {row["length"]: (row["sequence_id"], row["offset"]) for row in rows}
    assert assignments[25] == (assignments[70][0], 70)
    assert assignments[None] == assignments[0] == assignments[101] == (None, None)
    assert {row["row"] for row in rows} == {"kept"}
    assert collect_rows(pack_sequences(pieces.limit(0))) == []


def test_assembled_sequences_contain_all_pieces(spark, encoder):
    packed_df = pack_sequences(
        tokenize_and_split(documents(spark, EDGE_CASE_TEXTS), encoder, 16), 16
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    actual = {
        (row["doc_id"], row["piece"], row["start"]): sequences[row["sequence_id"]][
            4 * row["offset"] :
        ][: 4 * row["length"]]
        for row in collect_rows(packed_df)
    }
    assert actual == expected_pieces(encoder, dict(enumerate(EDGE_CASE_TEXTS)), 16)


def test_cli_writes_training_sequences(spark, tmp_path):
    folder = append_raw_rows(
        tmp_path, "documents", [dict(doc_id=1, text="a a"), dict(doc_id=2)]
    )
    main(
        ["training_sequences", "--data-dir", folder, "--result-dir", f"{folder}/out"],
        JOBS,
    )
    (sequence,) = published(spark, folder, "out")
    assert (len(sequence["ids"]), sequence["doc_ids"], sequence["offsets"]) == (
        16,
        [1, 2],
        [0, 3],
    )


def test_packed_documents_match_reference(spark, encoder):
    rows = collect_rows(packed_documents(spark, data_dir("sf0.001")))
    pieces = expected_pieces(
        encoder,
        {doc["doc_id"]: doc["text"] for doc in table("documents", "sf0.001")},
        2048,
    )
    actual = {
        (row["doc_id"], row["piece"], row["start"]): (row["length"], row["ids_crc32"])
        for row in rows
    }
    assert actual == {
        key: (len(ids) // 4, zlib.crc32(ids)) for key, ids in pieces.items()
    }
    assert_well_packed(rows, 2048)
