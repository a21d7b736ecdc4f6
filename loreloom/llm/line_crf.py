"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's potential depends on its own features and those of the previous and next lines. A document's score is the
length-weighted mean of its lines' marginal probabilities of being good, computed with forward-backward. Labels are
per document, so during training each line inherits its document's label. Documents are concatenated into chains so
that the label transitions at document boundaries let the model learn that quality can change within a text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loreloom.functions.core import ColumnOrName
from loreloom.llm.arrays import Ragged
from loreloom.llm.labels import labelled_sample
from loreloom.llm.line_features import N_FEATURES, extract_line_features
from loreloom.llm.texts import map_slices, apply_text_udf

_CHAIN_LINES = 32

# Prior log-odds that a line is good.
_PRIOR_BIAS = 2.0


def _potentials(
    features: np.ndarray, line_numbers: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute unary potentials. ``weights`` holds a bias, then weights for the current, previous and next line."""
    current, to_next, to_previous = weights[1:].reshape(3, -1) @ features.T
    has_prev = line_numbers > 0
    return (
        weights[0]
        + current
        + np.roll(to_next, 1) * has_prev
        + np.roll(to_previous * has_prev, -1)
    )


def _feature_totals(
    features: np.ndarray, line_numbers: np.ndarray, p_good: np.ndarray
) -> np.ndarray:
    """Return the gradient of ``p_good @ _potentials`` with respect to the weights."""
    has_prev = line_numbers > 0
    return np.append(
        p_good.sum(),
        np.stack(
            [p_good, np.roll(p_good * has_prev, -1), np.roll(p_good, 1) * has_prev]
        )
        @ features,
    )


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple:
    """Return each line's marginal probability of being good, expected transition counts and the log partition function.

    ``potentials`` score good (1) relative to bad (0). A chain starts wherever ``positions`` is 0, and each step is
    vectorized across all chains.
    """
    unary = np.column_stack([np.zeros(len(potentials)), potentials])
    steps = Ragged.of_lengths(
        np.argsort(positions, kind="stable"), np.bincount(positions)
    ).rows()[1:]
    forward = unary.copy()
    backward = np.zeros_like(unary)
    for lines in steps:
        prev_scores = forward[lines - 1]
        forward[lines] += np.logaddexp(
            prev_scores[:, :1] + transitions[0], prev_scores[:, 1:] + transitions[1]
        )
    for lines in reversed(steps):
        next_scores = unary[lines] + backward[lines]
        backward[lines - 1] = np.logaddexp(
            next_scores[:, :1] + transitions[:, 0],
            next_scores[:, 1:] + transitions[:, 1],
        )
    joint = forward + backward
    log_z = np.logaddexp(joint[:, 0], joint[:, 1])
    non_initial = np.flatnonzero(positions)
    next_scores = (unary + backward - log_z[:, None])[non_initial]
    expected_counts = np.exp(
        forward[non_initial - 1, :, None] + transitions + next_scores[:, None, :]
    ).sum(axis=0)
    return np.exp(joint[:, 1] - log_z), expected_counts, log_z[positions == 0].sum()


def _minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimize a strictly convex ``loss`` with L-BFGS. ``loss`` must return its value and gradient."""
    value, gradient = loss(params)
    history = []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction *= (
            np.dot(*history[-1]) / np.square(history[-1][1]).sum()
            if history
            else 1 / np.abs(gradient).sum()
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := loss(params - direction))[
            0
        ] > value - 1e-4 * gradient @ direction:
            direction /= 2
        if value - trial[0] < 1e-6:
            break
        history = [*history[-19:], (-direction, trial[1] - gradient)]
        params, (value, gradient) = params - direction, trial
    return params


@dataclass(frozen=True)
class LineCRF:
    """A fitted CRF. Features are standardised with ``centre`` and ``scale`` before ``weights`` are applied."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, text: ColumnOrName) -> Column:
        """Return a struct with the document ``score`` (0 to 1) and ``line_scores`` for lines that contain a word.

        Null or blank texts have no such lines and score 0. Identical texts get the same score.
        """
        return apply_text_udf(
            self._judge, "struct<score: double, line_scores: array<double>>", text
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        potentials = _potentials(
            (lines.features - self.centre) / self.scale, lines.numbers, self.weights
        )
        p_good = forward_backward(potentials, self.transitions, lines.numbers)[0]
        good_bytes, total_bytes = (
            np.bincount(lines.rows, lines.lengths * weight, len(texts))
            for weight in (p_good, 1)
        )
        line_scores = Ragged.of_lengths(
            p_good, np.bincount(lines.rows, minlength=len(texts))
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [good_bytes / np.maximum(total_bytes, 1), line_scores],
            ["score", "line_scores"],
        )


def _fit(
    features: np.ndarray, line_numbers: np.ndarray, labels: np.ndarray, penalty: float
) -> LineCRF:
    mean = features.sum(axis=0) / max(len(features), 1)
    scale = (
        np.sqrt(np.square(features - mean).sum(axis=0) / max(len(features), 1)) + 0.05
    )
    features = (features - mean) / scale
    chain_positions = np.arange(len(labels)) % _CHAIN_LINES
    non_initial = np.flatnonzero(chain_positions)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.append(
        _feature_totals(features, line_numbers, labels), transition_counts
    )
    prior = np.append(_PRIOR_BIAS, np.zeros(len(observed) - 1))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = _potentials(features, line_numbers, params[:-4])
        p_good, transitions, log_z = forward_backward(
            potentials, params[-4:].reshape(2, 2), chain_positions
        )
        expected = np.append(
            _feature_totals(features, line_numbers, p_good), transitions
        )
        deviation = params - prior
        return (
            log_z - observed @ params + penalty / 2 * deviation @ deviation,
            expected - observed + penalty * deviation,
        )

    fitted_params = _minimize(loss, prior)
    return LineCRF(mean, scale, fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> LineCRF:
    """Fit a CRF to ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good).

    Trains on a sample of at most ``max_examples`` labelled documents and ``max_lines`` of their lines. Duplicate
    rows count once. If there are no valid labels, every text that contains a word scores 0.88.
    """

    def featurize(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        lines = extract_line_features(texts)
        features = Ragged.of_lengths(
            lines.features.ravel(), np.full(len(lines.rows), N_FEATURES)
        ).to_arrow()
        doc_columns = {
            name: batch[name].take(lines.rows) for name in ("example", "label")
        }
        return doc_columns | {"number": lines.numbers, "features": features}

    sample = labelled_sample(docs, labels, max_examples).withColumn(
        "example", F.xxhash64("doc_id", "text")
    )
    featurized = map_slices(
        sample, featurize, "example long, label int, number long, features array<float>"
    )
    lines = (
        featurized.distinct().orderBy("example", "number").limit(max_lines).toArrow()
    )
    features = (
        lines["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    return _fit(
        features.astype(float),
        lines["number"].to_numpy(),
        lines["label"].to_numpy(),
        penalty,
    )
