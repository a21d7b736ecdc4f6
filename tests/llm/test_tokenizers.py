"""Test BPE token counts and SentencePiece IDs against the reference libraries."""

import json
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loreloom.llm.byte_pairs import BytePairEncoder, count_tokens
from loreloom.llm.queries import document_pieces, document_token_counts
from loreloom.llm.sentence_pieces import PieceCodec
from loreloom.llm.suffix_arrays import SuffixArray
from loreloom.llm.texts import to_ragged_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    data_dir,
    documents,
    prose,
    table,
)
from tests.support import evaluate_expression, collect_rows

FRAGMENTS = [
    *"abetTÉßé'.,!<|=-19 \n\t ́ 日😀",
    "  ",
    "the",
    "'s",
    "tion",
    "<|endoftext|>",
    "=" * 20,
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return BytePairEncoder(TOKENIZERS / request.param)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(str(TOKENIZERS / "piece_bpe_32k.model"))


def reference_token_ids(encoder, texts) -> list[list[int]]:
    return [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@settings(deadline=None)
@given(TRICKY_TEXTS)
def test_bpe_ids_match_reference(encoder, texts):
    assert encoder.encode(
        pa.array(texts)
    ).to_arrow().to_pylist() == reference_token_ids(encoder, texts)


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(spark, encoder):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000)] * 2
    docs_df = documents(
        spark, texts, [None] * len(texts), clashing=["n_tokens", "other"]
    )
    actual = [
        (row["n_bytes"], row["n_tokens"], row["other"])
        for row in collect_rows(count_tokens(docs_df, encoder))
    ]
    assert actual == [
        (len((text or "").encode()), len(ids), "clash")
        for text, ids in zip(texts, reference_token_ids(encoder, texts))
    ]
    assert collect_rows(count_tokens(documents(spark, []), encoder)) == []


def test_bpe_ignores_unreachable_vocab_entry_and_rejects_unsupported_pre_tokenizer(
    tmp_path,
):
    spec = json.loads((TOKENIZERS / "byte_bpe_50k.json").read_text())
    spec["model"]["vocab"]["qzqzq"] = 60_000
    (tmp_path / "extended.json").write_text(json.dumps(spec))
    extended_encoder = BytePairEncoder(tmp_path / "extended.json")
    assert (
        extended_encoder.count(pa.array(["qzqzq"])).to_pylist()
        == [len(reference_token_ids(extended_encoder, ["qzqzq"])[0])]
        != [1]
    )

    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="supported"):
        BytePairEncoder(tmp_path / "other.json")


def test_document_token_counts_match_reference(spark):
    docs = table("documents", "sf0.001")
    ids_per_doc = reference_token_ids(
        BytePairEncoder(TOKENIZERS / "word_bpe_49k.json"), [doc["text"] for doc in docs]
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 2048)
        for doc, ids in zip(docs, ids_per_doc)
    ]
    assert sorted(
        map(tuple, document_token_counts(spark, data_dir("sf0.001")).collect())
    ) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40), max_size=6),
    st.lists(st.text("ab\0", min_size=1, max_size=20), min_size=1),
)
def test_suffix_array_finds_all_occurrences(words, patterns):
    words, patterns = [*words, "a" * 30 + "b", "ab" * 15], [
        *patterns,
        "a" * 17,
        "ab" * 9,
        "a" * 8 + "b",
    ]
    data = b"".join(word.encode() + b"\xff" for word in words)
    actual = SuffixArray(np.frombuffer(data, np.uint8), 20).occurrences(
        to_ragged_bytes(pa.array(patterns))
    )
    expected = [
        [i for i in range(len(data)) if data.startswith(pattern.encode(), i)]
        for pattern in patterns
    ]
    assert [sorted(row) for row in actual.rows()] == expected


def test_sentencepiece_ids_match_reference_and_round_trip(spark, codec):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(FRAGMENTS, size)) for size in rng.integers(0, 40, 1500)
    ]
    vocab_texts = [
        codec.model.decode(ids.tolist()) for ids in rng.integers(259, 32_000, (1500, 6))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *vocab_texts,
        prose(2, 2000).replace(" ", ""),
        *[prose(3, 200_000)] * 3,
    ]
    ids = evaluate_expression(spark, codec.encode, texts)
    assert ids == codec.model.encode([text or "" for text in texts])
    assert evaluate_expression(spark, codec.decode, ids, "array<int>") == [
        text or "" for text in texts
    ]
    assert evaluate_expression(spark, codec.encode, []) == []


def test_decode_handles_edge_case_ids(spark, codec):
    valid_ids = [
        [],
        [1, 28705, 264, 0, 2, 200],
        [259, 264],
        [35, 264],
        [0, 264],
        [229, 153, 264],
        [229, 2, 153, 132],
    ]
    actual = evaluate_expression(
        spark, codec.decode, [*valid_ids, None, [None, -1, 99_999]], "array<int>"
    )
    assert actual == [
        *map(codec.model.decode, valid_ids),
        "",
        codec.model.decode([0, 0, 0]),
    ]


def test_all_documents_round_trip(spark, codec):
    actual = {
        row["doc_id"]: (row["ids"], row["round_trip"])
        for row in collect_rows(document_pieces(spark, data_dir()))
    }
    assert actual == {
        doc["doc_id"]: (codec.model.encode(doc["text"]), True)
        for doc in table("documents")
    }
    assert [
        row["round_trip"]
        for row in evaluate_expression(spark, codec.encode_checked, ["a▁b", None])
    ] == [False, True]


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field. Only supports integers and lengths below 128."""
    if isinstance(value, bytes):
        wire_type = 2
        payload = bytes([len(value)]) + value
    else:
        wire_type, payload = (
            (5, struct.pack("<f", value))
            if isinstance(value, float)
            else (0, bytes([value]))
        )
    tag = field_number << 3 | wire_type
    return bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7]) + payload


def write_model(path, pieces: list[str], model_type: str, byte_fallback: bool) -> str:
    """Write a SentencePiece model with synthetic scores. Multiples of 1/8 make float32 sums exact and ties frequent."""
    normal_type, unknown_type, byte_type = 1, 2, 6
    piece_types = {"<unk>": unknown_type} | {
        f"<0x{i:02X}>": byte_type for i in range(256 * byte_fallback)
    }
    piece_types |= {piece.replace(" ", "▁"): normal_type for piece in pieces}
    scores = (
        np.random.default_rng(0).integers(-96, -24, len(piece_types)) / 8
    ).tolist()
    entries = [
        field(1, piece.encode()) + field(2, score) + field(3, piece_types[piece])
        for piece, score in zip(piece_types, scores)
    ]
    trainer_spec = field(
        3, 1 + ["unigram", "bpe", "word", "char"].index(model_type)
    ) + field(35, int(byte_fallback))
    normalizer_spec = field(1, b"identity") + field(4, 0)
    path.write_bytes(
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )
    return str(path)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_reference(spark, tmp_path, codec, byte_fallback):
    pieces = [piece for piece in codec.ids if piece not in ("b", "é")]
    unigram = PieceCodec(
        write_model(tmp_path / "unigram.model", pieces, "unigram", byte_fallback)
    )
    rng = np.random.default_rng(1)
    random_texts = [
        "".join(rng.choice(FRAGMENTS, size)) for size in rng.integers(0, 40, 1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "b",
        "b",
        prose(2, 2000).replace(" ", ""),
        prose(3, 20_000),
    ]
    ids = evaluate_expression(spark, unigram.encode, texts)
    assert ids == unigram.model.encode([text or "" for text in texts])
    assert evaluate_expression(spark, unigram.decode, ids, "array<int>") == list(
        map(unigram.model.decode, ids)
    )
    assert evaluate_expression(spark, unigram.encode, [None, ""]) == [[], []]


def test_rejects_unsupported_model_type(tmp_path, codec):
    with pytest.raises(ValueError, match="supported"):
        PieceCodec(
            write_model(
                tmp_path / "char.model", list(codec.ids), "char", byte_fallback=True
            )
        )
