"""Tests for embedding providers."""

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from loreloom.operators.embedding import QUESTION, embed
from loreloom.plugins import resolve
from tests.support import evaluate_expression


def test_provider_receives_role_and_invalid_embeddings_become_null(spark):
    def provider():
        invalid_embeddings = {
            "none": None,
            "empty": [],
            "zero": [0, 0],
            "nan": [float("nan"), 1],
        }
        return lambda texts, role: [
            invalid_embeddings.get(text, [len(text), len(role)]) for text in texts
        ]

    texts = ["abc", None, "none", "empty", "zero", "nan", "abc"]
    actual = evaluate_expression(
        spark,
        lambda text: embed(text, provider, QUESTION, normalize=False, batch_size=2),
        texts,
    )
    assert actual == [[3, 8], None, None, None, None, None, [3, 8]]


def test_resolves_plugins_by_module_path_with_options():
    embedder = resolve("loreloom.operators.embedding:hashing_provider?dim=5")()
    assert embedder(["Two, two", "?"], QUESTION).max(axis=1).tolist() == [2, 1]
    with pytest.raises(ValueError, match="unknown plug-in"):
        resolve("nothing")


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a field in the protobuf wire format used by ONNX files."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def build_lookup_model(embedding_table: np.ndarray) -> bytes:
    """Build a serialized ONNX encoder that looks up each token's hidden state in ``embedding_table``."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: str, element_type: int) -> bytes:
        return field(1, name) + field(2, field(1, field(1, element_type)))

    gather_node = (
        field(1, "table")
        + field(1, "input_ids")
        + field(2, "states")
        + field(4, "Gather")
    )
    shape = b"".join(field(1, size) for size in embedding_table.shape)
    weights = (
        shape
        + field(2, float_type)
        + field(8, "table")
        + field(9, embedding_table.astype("<f4").tobytes())
    )
    graph_io = field(11, encode_value_info("input_ids", int64_type)) + field(
        12, encode_value_info("states", float_type)
    )
    graph = field(1, gather_node) + field(2, "lookup") + field(5, weights) + graph_io
    return field(1, 8) + field(7, graph) + field(8, field(2, 13))


def test_onnx_encoder_mean_pools_over_full_text(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1, "b": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model(np.eye(3)))
    provider = f"onnx?model={tmp_path}/model.onnx&tokenizer={tmp_path}/tokenizer.json&max_tokens=3"
    actual = evaluate_expression(
        spark,
        lambda text: embed(text, provider, normalize=False),
        ["a a a a a a a b", "b", ""] * 8,
    )
    assert actual == [[0, 0.875, 0.125], [0, 0, 1], None] * 8
