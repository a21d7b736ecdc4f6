"""Count keys (such as words) across a corpus and sum lookup table values over each document's keys.

The lookup tables grow with the corpus, so they stay distributed. Only the head, a bounded number of the most frequent
keys, is sent to each task for map-side lookup. The tail is joined, and has no hot keys to skew the join.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import alias_columns
from loreloom.llm.arrays import Ragged, changes
from loreloom.llm.texts import map_slices, iter_slices
from loreloom.operators.joins import lookup
from loreloom.session import materialize

Keys = Callable[[pa.Array], Ragged]

HEAD_ROWS = 1_000_000
_COUNTS_PER_TASK = 1_000_000


class KeyModel(NamedTuple):
    """A model that scores a text by summing a table's ``values`` columns over the keys extracted by ``keys_of``.

    ``table`` is materialized and has the ``key`` and ``uses`` columns from ``count_keys`` for the texts to be scored.
    ``results`` are expressions over the sums (named after ``values``) and the key count (named by ``size``).
    """

    table: DataFrame
    keys_of: Keys
    size: str
    values: Sequence[str]
    results: Sequence[Column]


def _merge_counts(partials: list[np.ndarray]) -> np.ndarray:
    """Sum partial counts by key. Each sorted array has three rows: keys, training counts and total counts."""
    stacked = np.concatenate(partials, axis=1)
    order = np.argsort(stacked[0], kind="stable")
    keys = stacked[0, order]
    run_starts = np.flatnonzero(changes(keys))
    return np.stack(
        [
            keys[run_starts],
            *(np.add.reduceat(counts[order], run_starts) for counts in stacked[1:]),
        ]
    )


def count_keys(docs: DataFrame, is_training: Column, extract_keys: Keys) -> DataFrame:
    """Count the occurrences of each ``key`` in the training texts (``count``) and in all texts (``uses``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = empty_counts = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start, texts in iter_slices(batch["text"]):
                keys, partials = extract_keys(texts), [totals]
                training_mask = np.repeat(
                    batch["trains"].slice(start, len(texts)).to_numpy(False),
                    keys.lengths,
                )
                for in_training in (True, False):
                    unique_keys, counts = np.unique(
                        keys.values[training_mask == in_training], return_counts=True
                    )
                    partials.append(
                        np.stack([unique_keys, counts * in_training, counts])
                    )
                totals = _merge_counts(partials)
                if totals.shape[1] > _COUNTS_PER_TASK:
                    yield pa.record_batch(list(totals), ["key", "count", "uses"])
                    totals = empty_counts
        yield pa.record_batch(list(totals), ["key", "count", "uses"])

    flagged_docs = docs.select(
        *alias_columns(
            text=F.make_valid_utf8("text"), trains=F.coalesce(is_training, F.lit(False))
        )
    )
    partial_counts = flagged_docs.mapInArrow(
        count_partition, "key long, count long, uses long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(
            *alias_columns(count=F.sum("count"), uses=F.sum("uses"))
        )
    )


def _head_predicate(table: DataFrame, head_rows: int) -> Column:
    """Return a predicate that selects at most ``head_rows`` of the most frequent keys."""
    frequency_bucket = F.floor(4 * F.log2("uses"))
    remaining = head_rows
    for bucket, n_rows in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - n_rows) < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def _make_head_scorer(model: KeyModel, in_head: Column) -> Callable[[pa.Array], dict]:
    """Build a function that sums the values of each text's head keys and lists its tail keys."""
    head = model.table.where(in_head).select("key", *model.values).toArrow()
    head_keys = pd.Index(head["key"].to_numpy())
    extract_keys = model.keys_of
    size_col = model.size
    head_values = {name: np.append(head[name].to_numpy(), 0.0) for name in model.values}

    def score_head(texts: pa.Array) -> dict:
        keys = extract_keys(texts)
        head_indices = head_keys.get_indexer(keys.values)
        row_indices = keys.owners
        sums = {
            name: np.bincount(row_indices, column[head_indices], len(keys))
            for name, column in head_values.items()
        }
        return {
            size_col: keys.lengths,
            f"{size_col}_rare": keys.where(head_indices < 0).to_arrow(),
        } | sums

    return score_head


def score_texts(
    docs: DataFrame, models: Sequence[KeyModel], head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Score the texts with all ``models`` in a single pass, returning ``doc_id`` and each model's result columns.

    Returns one row per input row, including rows with null or duplicate ids. Other columns are ignored.
    """
    head_predicates = [_head_predicate(model.table, head_rows) for model in models]
    head_scorers = list(map(_make_head_scorer, models, head_predicates))

    def score_batch(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        sums = {
            name: column
            for scorer in head_scorers
            for name, column in scorer(texts).items()
        }
        return {"doc_id": batch["doc_id"]} | sums

    fields = [f"{model.size} long, {model.size}_rare array<long>" for model in models]
    fields += [f"{name} double" for model in models for name in model.values]
    head_sums = map_slices(
        docs.select("doc_id", "text"), score_batch, ", ".join(["doc_id long", *fields])
    )
    totals = head_sums = materialize(
        head_sums.withColumn("row", F.monotonically_increasing_id())
    )
    for model, in_head in zip(models, head_predicates):
        tail_keys = head_sums.select(
            "row", F.explode(f"{model.size}_rare").alias("key")
        )
        sums = F.struct(*(F.sum(name).alias(name) for name in model.values))
        tail_sums = (
            lookup(tail_keys, model.table.where(~in_head), ["key"])
            .groupBy("row")
            .agg(sums.alias("rest"))
        )
        combined_sums = {
            name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))
            for name in model.values
        }
        totals = (
            totals.join(tail_sums, "row", "left")
            .withColumns(combined_sums)
            .drop("rest")
        )
    return totals.select(
        "doc_id", *(result for model in models for result in model.results)
    )
