"""Language-model scoring with prediction by partial matching (PPM), pretrained on the corpus.

Each byte is predicted from the longest context in which it occurred during training. Every longer context adds an
escape cost, estimated with Moffat's method C, and the bytes it predicts are excluded from shorter contexts. The context
trie is a DataFrame with one row per context and byte. Because the model is static after training, a byte's code length
depends only on the bytes just before it and is computed once per distinct n-gram.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loreloom.llm.arrays import Ragged
from loreloom.llm.key_sums import HEAD_ROWS, KeyModel, count_keys, score_texts
from loreloom.llm.texts import eight_byte_windows, to_ragged_bytes
from loreloom.operators.joins import lookup
from loreloom.session import materialize

# Sentinel bytes that never occur in UTF-8. START pads the initial context, and END is encoded after each text.
START, END = 0xFE, 0xFF
_ALPHABET_SIZE = 256

ORDER = 5


def _byte_ngrams(order: int, texts: pa.Array) -> Ragged:
    """Pack each byte and its context into one integer, with the predicted byte in the lowest bits."""
    text_bytes = to_ragged_bytes(pc.ascii_lower(texts))
    separator = np.array([END] + [START] * order, np.uint8)
    data = np.insert(
        text_bytes.values,
        np.repeat(text_bytes.offsets[1:], len(separator)),
        np.tile(separator, len(text_bytes)),
    )
    ngrams = eight_byte_windows(np.concatenate([separator[1:], data]), ">u8")[
        : len(data)
    ] >> 8 * (7 - order)
    separator_offsets = text_bytes.offsets[1:] + len(separator) * np.arange(
        len(text_bytes)
    )
    padding_indices = (
        separator_offsets[:, None] + np.arange(1, len(separator))
    ).ravel()
    return Ragged.of_lengths(
        np.delete(ngrams, padding_indices).view(np.int64), text_bytes.lengths + 1
    )


def _last_bytes(ngram: Column, n_bytes: Column) -> Column:
    return ngram.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n_bytes) - 1
    )


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context ``depth``, with the trie ``node`` at that depth."""
    exploded = ngrams.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("node", _last_bytes(F.col("key"), F.col("depth") + 1))


def _log_probability(count: Column, total: Column, n_distinct: Column) -> Column:
    """Return the log10 probability of a byte, or of an escape if ``count`` is 0. Contexts with no counts score 0."""
    return F.when(
        n_distinct > 0,
        F.log10(F.when(count > 0, count).otherwise(n_distinct) / (total + n_distinct)),
    ).otherwise(0.0)


def _backoff_scores(ngrams: DataFrame, order: int) -> DataFrame:
    """Score each node whose byte is unseen in its context using the next shorter context, after exclusion.

    A shorter context contains every byte seen in a longer one, so only the bytes of the context just escaped need to
    be excluded. A window partition holds the children of one context: at most 256 contexts of 256 bytes each.
    """
    count = F.col("count")
    depth = F.col("depth")
    context = F.shiftright("node", 8)
    trie = (
        _with_suffixes(ngrams, order)
        .groupBy("depth", "node")
        .agg(F.sum(count).alias("count"))
    )
    parent = _last_bytes(context, F.greatest(depth - 1, F.lit(0)))
    trie = trie.withColumns(
        {
            "parent": parent,
            "context": context,
            "byte": _last_bytes(F.col("node"), F.lit(1)),
        }
    )
    by_parent = Window.partitionBy("depth", "parent")
    by_byte, by_context = (
        Window.partitionBy("depth", "parent", key) for key in ("byte", "context")
    )
    node_counts = trie.repartition("depth", "parent").withColumns(
        {
            "parent_count": F.sum(count).over(by_byte),
            "is_first": F.col("node")
            == F.min(F.when(count > 0, F.col("node"))).over(by_byte),
        }
    )
    n_excluded = F.count_if(count > 0).over(by_context)
    total = F.sum(count).over(by_parent) - F.sum(
        F.when(count > 0, F.col("parent_count")).otherwise(0)
    ).over(by_context)
    n_distinct = F.count_if("is_first").over(by_parent) - n_excluded
    uniform_log_prob = -F.log10(_ALPHABET_SIZE - n_excluded)
    log_prob = F.when(
        depth > 0, _log_probability(F.col("parent_count"), total, n_distinct)
    ).otherwise(uniform_log_prob)
    return (
        node_counts.withColumn("score", log_prob)
        .where(count == 0)
        .select("depth", "node", "score")
    )


def code_lengths(ngrams: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's ``key``, ``uses`` and ``score`` (log10 probability of its last byte given the context)."""
    count = F.col("count")
    by_context = Window.partitionBy(F.shiftright("key", 8))
    max_order_score = _log_probability(
        count, F.sum(count).over(by_context), F.count_if(count > 0).over(by_context)
    )
    backoff = lookup(
        _with_suffixes(ngrams.where(count == 0), order),
        _backoff_scores(ngrams, order),
        ["depth", "node"],
    )
    scores = ngrams.select("key", "uses", max_order_score.alias("score")).union(
        backoff.select("key", "uses", "score")
    )
    return scores.groupBy("key", "uses").agg(F.sum("score").alias("score"))


def fit_ppm(docs: DataFrame, is_training: Column, order: int = ORDER) -> KeyModel:
    """Fit the model used by ``ppm_scores``, so that ``docs`` can be scored in one pass with other models."""
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    extract_ngrams = partial(_byte_ngrams, order)
    table = materialize(
        code_lengths(count_keys(docs, is_training, extract_ngrams), order)
    )
    bits_per_byte = -F.col("score") * np.log2(10) / F.col("n_coded")
    return KeyModel(
        table,
        extract_ngrams,
        "n_coded",
        ["score"],
        [F.col("score"), bits_per_byte.alias("bits_per_byte")],
    )


def ppm_scores(
    docs: DataFrame, is_training: Column, order: int = ORDER, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Train on rows where ``is_training`` is true and score each full ``text`` with contexts of up to ``order`` bytes.

    Text is encoded as UTF-8 with A-Z lowercased, followed by an end marker. Returns ``doc_id``, ``score`` (the log10
    probability) and ``bits_per_byte`` for each row. Null text is treated as empty, and duplicate rows are each counted
    and scored. Without training rows, all bytes are equally likely. Other columns are ignored.
    """
    return score_texts(docs, [fit_ppm(docs, is_training, order)], head_rows)
