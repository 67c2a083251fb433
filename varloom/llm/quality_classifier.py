"""Document quality scoring using a generalized additive model with pairwise interactions.

The log odds are a sum of table lookups: one table per document statistic and one per selected feature
pair. The tables are learned by cyclic boosting of shallow trees, one term at a time, as in
Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.labelled import logistic, prior_log_odds
from varloom.llm.statistics import (
    assign_bins,
    count_statistics,
    build_feature_matrix,
    collect_labelled_features,
    compute_quantile_edges,
)
from varloom.llm.texts import map_texts

_TREE_DEPTH = 2
# Added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges per feature and a table of log odds by bin per term (one or two feature indices)."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = assign_bins(features, self.edges)
        return logistic(
            self.intercept
            + sum(table[tuple(bins[list(term)])] for term, table in self.tables.items())
        )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **options
) -> AdditiveModel:
    """Fit the model on at most `max_rows` documents that `labels` (doc_id, label) marks as good (1) or poor (0).

    Null labels are ignored. With no labels, every score is 0.5. `options` are passed to `fit_additive_model`.
    """
    return fit_additive_model(
        *collect_labelled_features(docs, labels, max_rows), **options
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace `score`, the probability that a document is good, in one pass without a shuffle.

    The score depends only on the full text. Null text is scored as empty text, whose statistics are
    all 0. All rows are preserved, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(build_feature_matrix(count_statistics(texts)))
        )

    return docs.withColumn("score", map_texts(lambda: score_batch, "double"))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    bins: int = 32,
    pairs: int = 6,
    cycles: int = 60,
    rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects for `cycles` rounds, then the `pairs` interactions that best explain the residuals."""
    edges = compute_quantile_edges(features, bins)
    intercept = prior_log_odds(labels)
    binned = assign_bins(features, edges)
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histogram(term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's flat index into the term's table, and the stacked residual and Hessian histograms."""
        shape = tuple(len(edges[feature]) + 1 for feature in term)
        bin_indices = np.ravel_multi_index(binned[list(term)], shape)
        probs = logistic(log_odds)
        hist = [
            np.bincount(bin_indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return bin_indices, np.reshape(hist, (2, *shape))

    def boost(terms: list[Term]) -> None:
        for term in terms * cycles:
            bin_indices, hist = build_histogram(term)
            update = rate * (
                _fit_shallow_tree(hist)
                if len(term) == 1
                else _fit_interaction_tree(hist)[1]
            )
            tables[term] = tables.get(term, 0) + update
            np.add(log_odds, update.ravel()[bin_indices], out=log_odds)

    boost([(feature,) for feature in range(len(edges))])
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_fit_interaction_tree(build_histogram(pair)[1])[0],
    )
    boost(ranked_pairs[:pairs])
    return AdditiveModel(intercept, edges, tables)


def _compute_leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the gain from a Newton step on a leaf with the given residual and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _step(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _fit_shallow_tree(hist: np.ndarray, depth: int = _TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value (Newton step) for each bin."""
    total = hist.sum(axis=1)
    left_sums = hist.cumsum(axis=1)[:, :-1]
    gains = _compute_leaf_gain(left_sums) + _compute_leaf_gain(
        total[:, None] - left_sums
    )
    if not depth or gains.max(initial=0) <= _compute_leaf_gain(total):
        return np.full(hist.shape[1], _step(total))
    return np.concatenate(
        [
            _fit_shallow_tree(child, depth - 1)
            for child in np.split(hist, [gains.argmax() + 1], axis=1)
        ]
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features. Return its gain and its table of Newton steps.

    The splits are chosen jointly because neither may reveal an interaction on its own.
    """
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=-1,
    )
    gains = _compute_leaf_gain(quadrants).sum(axis=-1)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, column_indices = np.indices(gains.shape)
    return (
        gains[row, column],
        _step(quadrants[:, row, column])[
            2 * (row_indices > row) + (column_indices > column)
        ],
    )
