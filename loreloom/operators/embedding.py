"""Batched text embedding with pluggable providers.

A provider is a plug-in (see ``loreloom.plugins``) whose factory returns a function ``(texts, role) -> vectors``.
The role is 'document' or 'question', since many models embed the two differently. The result is a matrix with one
row per text, or a list in which None or an empty vector marks a text that could not be embedded.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.plugins import Plugin, resolve

DOCUMENT, QUESTION = "document", "question"
DEFAULT_PROVIDER = "hashing"

Embedder = Callable[[list[str], str], Sequence]


def _digest(word: bytes) -> bytes:
    return hashlib.md5(word, usedforsecurity=False).digest()[:4]


class _WordDigestCache(dict):
    """Bounded cache mapping text fragments to their word digests (four bytes per word).

    Splitting on ASCII separators is much faster than a Unicode regex, so the regex only runs on cache misses.
    """

    CAPACITY = 1 << 20
    SEPARATORS_TO_SPACES = bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    )

    def of_text(self, text: str) -> bytes:
        return b"".join(
            map(
                self.__getitem__,
                text.lower().encode().translate(self.SEPARATORS_TO_SPACES).split(),
            )
        )

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.CAPACITY:
            self.clear()
        decoded = piece.decode()
        words = (
            [piece]
            if decoded.isalnum()
            else map(str.encode, re.findall(r"[^\W_]+", decoded))
        )
        return self.setdefault(piece, b"".join(map(_digest, words)))


def hashing_provider(dim: int | str = 256) -> Embedder:
    """Return a feature-hashing embedder that counts lowercased words in ``dim`` buckets chosen by MD5.

    It needs no model and is deterministic across machines. A text without words is hashed as a single word, so
    every text gets a nonzero vector.
    """
    num_buckets = int(dim)
    digest_cache = _WordDigestCache()

    def count_words(texts: list[str], role: str) -> np.ndarray:
        digests = [
            digest_cache.of_text(text) or _digest(text.encode()) for text in texts
        ]
        row_offsets = np.repeat(
            np.arange(len(texts)) * num_buckets,
            [len(packed) // 4 for packed in digests],
        )
        flat_indices = (
            row_offsets + np.frombuffer(b"".join(digests), "<u4") % num_buckets
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            len(texts), num_buckets
        )

    return count_words


def onnx_provider(
    model: str, tokenizer: str, max_tokens: int | str = 512, question_prefix: str = ""
) -> Embedder:
    """Return an embedder that mean-pools the token hidden states of an ONNX encoder.

    ``model`` and ``tokenizer`` are file paths that must be readable on the executors. A text longer than
    ``max_tokens`` is encoded in several windows and pooled across all of them.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    text_tokenizer = Tokenizer.from_file(tokenizer)
    text_tokenizer.no_padding()
    text_tokenizer.no_truncation()
    window_tokens = int(max_tokens) - text_tokenizer.num_special_tokens_to_add(False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model, options)

    def tokenize_into_windows(text: str) -> list[list[int]]:
        encoding = text_tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(window_tokens)
        processed = text_tokenizer.post_process(encoding)
        return [window.ids for window in (processed, *processed.overflowing)]

    def sum_hidden_states(windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(np.int64)
        input_ids = np.zeros_like(mask)
        input_ids[mask == 1] = np.concatenate(windows)
        feeds = {
            "input_ids": input_ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_states = session.run(
            None, {feed.name: feeds[feed.name] for feed in session.get_inputs()}
        )[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1)

    def encode(texts: list[str], role: str) -> np.ndarray:
        text_windows = [
            tokenize_into_windows(question_prefix + text if role == QUESTION else text)
            for text in texts
        ]
        windows = [window for group in text_windows for window in group]
        step = len(texts)
        sums = np.concatenate(
            [
                sum_hidden_states(windows[i : i + step])
                for i in range(0, len(windows), step)
            ]
        )
        offsets = np.cumsum([0] + [len(group) for group in text_windows[:-1]])
        token_counts = np.add.reduceat([len(window) for window in windows], offsets)
        return np.add.reduceat(sums, offsets) / np.maximum(token_counts, 1)[:, None]

    return encode


PROVIDERS = {"hashing": hashing_provider, "onnx": onnx_provider}


def _as_matrix(vectors: Sequence, expected_count: int) -> np.ndarray:
    """Convert a provider's result to a matrix, with a row of zeros for each missing vector."""
    if len(vectors) != expected_count:
        raise ValueError(
            f"the provider returned {len(vectors)} vectors for {expected_count} texts"
        )
    if not isinstance(vectors, np.ndarray):
        zeros = np.zeros(
            max((len(vector) for vector in vectors if vector is not None), default=0)
        )
        vectors = [
            zeros if vector is None or len(vector) == 0 else vector
            for vector in vectors
        ]
    return np.asarray(vectors, np.float64)


def _embed_batch(
    embedder: Embedder, texts: pa.Array, role: str, normalize: bool
) -> pa.Array:
    encoded = texts.dictionary_encode()
    distinct_texts = encoded.dictionary.to_pylist()
    if not distinct_texts:
        return pa.nulls(len(texts), pa.list_(pa.float32()))
    vectors = _as_matrix(embedder(distinct_texts, role), len(distinct_texts))
    norms = np.linalg.norm(vectors, axis=1)
    is_valid = np.isfinite(norms) & (norms > 0)
    if normalize:
        vectors = vectors / np.where(is_valid, norms, 1)[:, None]
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    embeddings = pa.ListArray.from_arrays(
        offsets, vectors.astype(np.float32).ravel(), mask=pa.array(~is_valid)
    )
    return embeddings.take(encoded.indices)


def embed(
    text: ColumnOrName,
    provider: Plugin = DEFAULT_PROVIDER,
    role: str = DOCUMENT,
    normalize: bool = True,
    batch_size: int = 64,
) -> Column:
    """Return the text's embedding, L2-normalized by default; null for null text or a missing, zero or non-finite vector."""
    if role not in (DOCUMENT, QUESTION):
        raise ValueError(f"role must be {DOCUMENT!r} or {QUESTION!r}, not {role!r}")
    load_embedder = resolve(provider, PROVIDERS)

    @F.arrow_udf("array<float>")
    def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedder = load_embedder()
        for batch in batches:
            slices = (
                batch[start : start + batch_size]
                for start in range(0, len(batch), batch_size)
            )
            yield pa.concat_arrays(
                [_embed_batch(embedder, texts, role, normalize) for texts in slices]
            )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and run the model twice.
    return embed_texts.asNondeterministic()(text)
