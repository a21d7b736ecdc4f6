"""Toxicity scoring of deobfuscated text, using a noisy-OR model over a learned lexicon.

A single abusive word makes a document toxic, regardless of its length. Each lexicon term (a word or word prefix)
therefore has a probability of making its document toxic, and the score is the probability that at least one does.
A term is selected if its documents are toxic far more often than the base rate explains. The weights are then fitted
jointly, so a term gets no credit for documents that other terms already explain.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName, alias_columns
from loreloom.llm.arrays import Ragged
from loreloom.llm.deobfuscation import Deobfuscator, fit_deobfuscator, letter_mask
from loreloom.llm.labels import labelled_sample
from loreloom.llm.shingles import band_signatures, distinct_in_rows, shingle_sets
from loreloom.llm.texts import (
    eight_byte_windows,
    hash_spans,
    map_slices,
    runs,
    apply_text_udf,
)
from loreloom.session import materialize

_STEM_BYTES = np.arange(4, 9)

# Priors: the fraction of all terms that are abusive, and the fraction of their documents that are toxic.
_ABUSIVE_TERMS, _PRECISION = 1e-4, 0.95
_MIN_LOG_ODDS = -3.0


def _extract_terms(text: Ragged) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the terms (word hash and stems) of each distinct word."""
    spans = runs(letter_mask(text.values), text.offsets)
    word_ids, hashes = pd.factorize(hash_spans(text.values, spans.starts, spans.ends))
    span_by_word = np.zeros(len(hashes), np.int64)
    span_by_word[word_ids] = np.arange(len(word_ids))
    starts = spans.starts[span_by_word]
    lengths = (spans.ends - spans.starts)[span_by_word]
    stems = eight_byte_windows(text.values, ">u8")[starts, None] >> (
        64 - 8 * _STEM_BYTES
    ).astype(np.uint64)
    is_valid = lengths[:, None] >= np.append(0, _STEM_BYTES)
    terms = np.column_stack([hashes, stems.astype(np.int64)])[is_valid]
    return Ragged(word_ids, spans.offsets), Ragged.of_lengths(
        terms, is_valid.sum(axis=1)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier.

    ``terms`` is ordered most predictive first. ``leak`` is the probability that a text with no matches is toxic.
    """

    deobfuscator: Deobfuscator
    terms: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the text as a whole is toxic. Null and empty texts score ``leak``."""
        return apply_text_udf(
            lambda texts: pa.array(self.chances(self.matches(texts))), "double", text
        )

    def matches(self, texts: pa.Array) -> Ragged:
        """Return the term indices found in each deobfuscated text. A word matches only its most predictive term."""
        words, terms = _extract_terms(self.deobfuscator.restored(texts))
        no_match = len(self.terms)
        best_terms = np.minimum.reduceat(
            pd.Index(self.terms).get_indexer(terms.values) % (no_match + 1),
            terms.offsets[:-1],
        )
        matched = Ragged(best_terms[words.values], words.offsets)
        return distinct_in_rows(matched.where(matched.values < no_match))

    def chances(self, matches: Ragged) -> np.ndarray:
        """Compute the noisy-OR probability for each row of ``matches``."""
        log_prob_clean = np.bincount(
            matches.owners, np.log1p(-self.weights[matches.values]), len(matches)
        )
        return 1 - (1 - self.leak) * np.exp(log_prob_clean)


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate texts that share an LSH band and a label.

    Duplicates of a single toxic text would otherwise make all of its rare words look abusive.
    """
    bands = apply_text_udf(
        lambda texts: band_signatures(shingle_sets(texts, 3)).to_arrow(),
        "array<long>",
        "text",
    )
    with_bands = materialize(sample.withColumn("bands", bands))
    doc_bands = with_bands.select("doc_id", "label", F.explode("bands").alias("band"))
    min_doc_ids = doc_bands.groupBy("band", "label").agg(F.min("doc_id").alias("first"))
    duplicate_ids = (
        doc_bands.join(min_doc_ids, ["band", "label"])
        .where("doc_id != first")
        .select("doc_id")
        .distinct()
    )
    return with_bands.join(F.broadcast(duplicate_ids), "doc_id", "left_anti").select(
        "text", "label"
    )


def _build_lexicon(
    examples: DataFrame, deobfuscator: Deobfuscator, max_terms: int
) -> pa.Table:
    """Select the terms most likely to be abusive.

    ``belief`` is the posterior probability that a term is abusive, and ``weight`` is that times the term's precision.
    """

    def count_terms(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        words, terms = _extract_terms(deobfuscator.restored(texts))
        doc_terms = distinct_in_rows(distinct_in_rows(words).expand(terms))
        term_ids, distinct_terms = pd.factorize(doc_terms.values)
        toxic_counts = np.bincount(
            term_ids, batch["label"].to_numpy()[doc_terms.owners]
        )
        return {
            "term": distinct_terms,
            "toxic": toxic_counts.astype(np.int64),
            "seen": np.bincount(term_ids),
        }

    partial_counts = map_slices(
        examples, count_terms, "term long, toxic long, seen long"
    )
    counts = materialize(
        partial_counts.groupBy("term").agg(
            *alias_columns(toxic=F.sum("toxic"), seen=F.sum("seen"))
        )
    )
    total_toxic, total_seen = (
        counts.agg(F.sum("toxic"), F.sum("seen")).fillna(0).first()
    )
    base_rate = (total_toxic + 1) / (total_seen + 2)
    n_toxic, n_seen = F.col("toxic"), F.col("seen")
    log_prior, toxic_llr, clean_llr = np.log(
        [_ABUSIVE_TERMS, _PRECISION / base_rate, (1 - _PRECISION) / (1 - base_rate)]
    )
    log_odds = n_toxic * toxic_llr + (n_seen - n_toxic) * clean_llr + log_prior
    posterior = 1 / (1 + F.exp(-log_odds))
    candidates = counts.where(
        (log_odds > _MIN_LOG_ODDS) & (n_toxic > n_seen * base_rate)
    )
    weighted = candidates.select(
        "term",
        *alias_columns(
            belief=posterior, weight=posterior * (n_toxic + 1) / (n_seen + 2)
        ),
    )
    return weighted.orderBy(F.desc("weight"), "term").limit(max_terms).toArrow()


def _fit_weights(
    model: ToxicityModel, posteriors: np.ndarray, matches: Ragged, labels: np.ndarray
) -> ToxicityModel:
    """Fit the weights and leak by expectation maximisation.

    Each weight is smoothed towards its initial value with a pseudocount of 0.5 and capped at the term's posterior.
    """
    initial_weights = model.weights
    doc_indices = matches.owners
    doc_freqs = np.bincount(matches.values, minlength=len(posteriors))
    for _ in range(100):
        scaled_labels = labels / model.chances(matches)
        expected_counts = model.weights * np.bincount(
            matches.values, scaled_labels[doc_indices], len(posteriors)
        )
        weights = np.minimum(
            (expected_counts + 0.5 * initial_weights) / (doc_freqs + 0.5), posteriors
        )
        model = replace(
            model,
            weights=weights,
            leak=(model.leak * scaled_labels.sum() + 0.01) / (len(labels) + 1),
        )
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The character model is fitted on all texts. The lexicon has at most ``max_terms`` terms and is learned from a sample
    of at most ``max_examples`` labelled documents. Without usable labels, every text scores 0.01.
    """
    deobfuscator = fit_deobfuscator(docs)
    examples = _deduplicate_sample(
        labelled_sample(docs, labels, max_examples).dropDuplicates()
    )
    lexicon = _build_lexicon(examples, deobfuscator, max_terms)
    model = ToxicityModel(
        deobfuscator,
        lexicon["term"].to_numpy(),
        lexicon["weight"].to_numpy(),
        leak=0.01,
    )
    matches_col = apply_text_udf(
        lambda texts: model.matches(texts).to_arrow(), "array<long>", "text"
    )
    rows = sorted(examples.select("label", matches_col.alias("matches")).collect())
    matches = Ragged.of_lists([row.matches for row in rows], np.int64)
    return _fit_weights(
        model,
        lexicon["belief"].to_numpy(),
        matches,
        np.array([row.label for row in rows]),
    )
