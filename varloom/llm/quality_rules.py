"""Quality filtering using two fixed rules and gradient-boosted trees over document statistics.

Trees are stored in flat node arrays, so a batch of documents is evaluated against all of them at once.
Selected features have monotonic constraints: more symbols or repetition can never raise a document's score.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.labelled import logistic, prior_log_odds
from varloom.llm.rows import with_struct_fields
from varloom.llm.statistics import (
    FEATURES,
    assign_bins,
    count_statistics,
    build_feature_matrix,
    collect_labelled_features,
    compute_quantile_edges,
)
from varloom.llm.texts import map_texts, make_struct_array

# Features in which the score must be non-decreasing (1) or non-increasing (-1).
MONOTONE_CONSTRAINTS = {
    "letter_share": 1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "letterless_word_share": -1,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.1


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as node arrays. Values above the threshold go to `left + 1`; a leaf points to itself."""

    intercept: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return logistic(self.intercept + self.value[nodes].sum(axis=1))


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    monotone: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    **options,
) -> Forest:
    """Fit the trees on at most `max_rows` documents that `labels` (doc_id, label) marks as good (1) or poor (0).

    Null labels are ignored. With no labels, every score is 0.5, so only the fixed rules filter
    documents. `options` are passed to `fit_forest`.
    """
    if unknown := monotone.keys() - FEATURES.keys():
        raise ValueError(f"No such features: {sorted(unknown)}")
    constraints = np.array([monotone.get(name, 0) for name in FEATURES])
    return fit_forest(
        *collect_labelled_features(docs, labels, max_rows), constraints, **options
    )


def apply_quality_rules(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `REPORTED_COUNTS`, `base_failed`, `kept` and `score` columns in one pass without a shuffle.

    A document fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent`
    of them are in repeated windows. Null and empty texts therefore fail, with counts of 0. Other documents
    are kept if they score at least `min_score`. All rows are preserved, empty input gives empty output, and
    existing columns with these names are replaced.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        n_words = counts["n_words"]
        score = model.probability(build_feature_matrix(counts))
        failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        reported = {name: counts[name] for name in REPORTED_COUNTS}
        return make_struct_array(
            **reported,
            base_failed=failed,
            kept=~failed & (score >= min_score),
            score=score,
        )

    fields = [
        *(f"{name} long" for name in REPORTED_COUNTS),
        "base_failed boolean",
        "kept boolean",
        "score double",
    ]
    return with_struct_fields(
        docs, map_texts(lambda: evaluate_batch, f"struct<{', '.join(fields)}>")
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.2,
) -> Forest:
    """Fit trees on binned features using Newton boosting with logistic loss.

    `constraints` holds each feature's monotonic constraint: 1, -1 or 0 (unconstrained). A split on a
    constrained feature must order its child values accordingly, and their midpoint then bounds every
    leaf in both subtrees. This makes each tree, and therefore the ensemble, monotonic.
    """
    edges = compute_quantile_edges(features, bins)
    intercept = prior_log_odds(labels)
    binned = assign_bins(features, edges)
    log_odds = np.full(len(labels), intercept)
    has_edge = (
        np.arange(bins)
        < np.array([len(feature_edges) for feature_edges in edges])[:, None]
    )
    nodes, roots = [], []
    for _ in range(trees):
        probs = logistic(log_odds)
        grad_stats = np.array([labels - probs, probs * (1 - probs)])
        roots.append(len(nodes))
        # Nodes are numbered breadth-first in queue order. The queue grows during iteration.
        queue = [(np.arange(len(labels)), -np.inf, np.inf, 0)]
        for rows, low, high, level in queue:
            split = level < depth and _find_best_split(
                binned[:, rows], grad_stats[:, rows], has_edge, constraints, low, high
            )
            if not split:
                value = rate * _fit_leaf(grad_stats[:, rows].sum(axis=1), low, high)[0]
                log_odds[rows] += value
                nodes.append((0, np.inf, len(nodes), value))
                continue
            feature, split_bin, midpoint = split
            nodes.append(
                (feature, edges[feature][split_bin], roots[-1] + len(queue), 0.0)
            )
            direction, left_mask = (
                constraints[feature],
                binned[feature, rows] <= split_bin,
            )
            bounds = (
                [(low, midpoint), (midpoint, high)][::direction]
                if direction
                else [(low, high)] * 2
            )
            queue += [
                (child, *bound, level + 1)
                for child, bound in zip((rows[left_mask], rows[~left_mask]), bounds)
            ]
    return Forest(intercept, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _fit_leaf(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and its gain, given the residual and Hessian sums."""
    value = np.clip(sums[0] / (sums[1] + _L2_PENALTY), low, high)
    return value, sums[0] * value - (sums[1] + _L2_PENALTY) * value**2 / 2


def _find_best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    has_edge: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of child values), or None if gain is too low."""
    left_sums = np.cumsum(
        [
            [np.bincount(bins, stat, has_edge.shape[1]) for bins in binned]
            for stat in grad_stats
        ],
        axis=2,
    )
    total = left_sums[:, :, -1:]
    (left, left_gain), (right, right_gain) = _fit_leaf(left_sums, low, high), _fit_leaf(
        total - left_sums, low, high
    )
    is_valid = has_edge & (constraints[:, None] * (right - left) >= 0)
    gains = np.where(
        is_valid, left_gain + right_gain - _fit_leaf(total, low, high)[1], 0
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*map(int, best), (left[best] + right[best]) / 2)
        if gains[best] > _MIN_SPLIT_GAIN
        else None
    )
