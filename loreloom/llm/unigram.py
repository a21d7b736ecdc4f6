"""A word unigram model, used as the baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.llm.arrays import Ragged
from loreloom.llm.key_sums import HEAD_ROWS, KeyModel, count_keys, score_texts
from loreloom.llm.texts import word_hashes


def _tokenize(texts: pa.Array) -> Ragged:
    words = word_hashes(texts)
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], 0), words.lengths + 1
    )


def fit_unigram(docs: DataFrame, is_training: Column) -> KeyModel:
    """Fit the model used by ``unigram_scores``, so it can score ``docs`` in a single pass with other models."""
    count = F.col("count")
    counts = count_keys(docs, is_training, _tokenize)
    total_tokens, vocab_size = (
        counts.agg(F.sum(count), F.count_if(count > 0)).fillna(0).first()
    )
    probability = (count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
    token_scores = counts.withColumns(
        {"n_known": F.signum(count), "base_score": F.log10(probability)}
    )
    count_cols = alias_columns(
        n_known=F.col("n_known").cast("long"),
        train_tokens=F.lit(total_tokens).cast("long"),
    )
    output_cols = [F.col("n_tokens"), *count_cols, F.col("base_score")]
    return KeyModel(
        token_scores, _tokenize, "n_tokens", ["n_known", "base_score"], output_cols
    )


def unigram_scores(
    docs: DataFrame, is_training: Column, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Score every ``text`` using token counts from the rows where ``is_training`` is true, with add-0.5 smoothing.

    Tokens are ASCII-lowercased words, identified by 64-bit hashes, followed by an end-of-text token. Each output row
    has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (the log10
    probability). Null text is treated as empty, and duplicate rows are each counted and scored. Other columns are
    ignored.
    """
    return score_texts(docs, [fit_unigram(docs, is_training)], head_rows)
