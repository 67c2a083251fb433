"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Each feature has its own learning rate, and the L1 penalty leaves nearly all
weights at exactly zero, so the model is sparse and cheap to broadcast.
"""

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from varloom.functions.vectorized import flatten_strings
from varloom.llm.labelled import sample_labelled_documents, logistic, prior_log_odds
from varloom.llm.texts import (
    TextFunction,
    binary_slices,
    factorize,
    hash_columns,
    hash_strings,
    map_texts,
    split_words,
)

# Feature hash width in bits, which caps the model size at 32 MB.
FEATURE_BITS = 22
# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one or two words.
_SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
# Each word's prefix is also a feature, so rare inflections share a weight with common ones.
_STEM_LENGTH = 5
# Additive smoothing: the pseudocount added to each feature's per-class frequencies.
_SMOOTHING = 4.0
# The value of a feature that is equally frequent in both classes.
_BASE_VALUE = 0.1
_BYTES_PER_TASK = 1 << 20

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    dtype=np.uint8,
)
# Non-ASCII punctuation such as quotation marks and dashes.
_OTHER_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…。、"


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores only the features with non-zero weights."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def scorer(self) -> TextFunction:
        dense_weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense_weights[self.features] = self.weights
        feature_mask = dense_weights != 0

        def score(texts: pa.Array) -> pa.Array:
            text_indices, features = extract_hashed_features(texts, feature_mask)
            return pa.array(
                logistic(
                    self.intercept
                    + np.bincount(text_indices, dense_weights[features], len(texts))
                )
            )

        return score


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs, optionally filtered by `feature_mask`.

    Case and punctuation are ignored.
    """
    data, text_offsets = flatten_strings(texts)
    words = split_words(
        binary_slices(_PUNCTUATION_TO_SPACE[data], text_offsets).view(pa.large_string())
    )
    codes, vocabulary = factorize(words.values)
    vocabulary = pc.utf8_lower(pc.utf8_trim(vocabulary, _OTHER_PUNCTUATION))
    stem_codes, stems = factorize(pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH))
    word_hashes = hash_strings(vocabulary)[codes]
    stem_hashes = hash_strings(stems)[stem_codes][codes]
    pairs = []
    for feature_type, (hashes, offsets) in enumerate(
        [
            *((word_hashes, pattern) for pattern in _SKIP_GRAM_OFFSETS),
            (stem_hashes, (0,)),
        ]
    ):
        num_ngrams = max(len(hashes) - offsets[-1], 0)
        ngram_hashes = hash_columns(
            *(hashes[offset : offset + num_ngrams] for offset in offsets),
            seed=feature_type,
        )
        features = (ngram_hashes >> 64 - FEATURE_BITS).view(np.int64)
        text_indices = words.owners[:num_ngrams]
        is_valid = text_indices == words.owners[offsets[-1] :]
        if feature_mask is not None:
            is_valid &= feature_mask[features]
        pairs.append(text_indices[is_valid] << FEATURE_BITS | features[is_valid])
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << FEATURE_BITS)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    **options,
) -> ToxicityModel:
    """Fit the model on documents that `labels` (doc_id, label) marks as toxic (1) or not (0).

    The training sample is limited to `max_rows` untruncated documents and `max_bytes` of text. Features
    are hashed on the executors and collected to the driver, taking about three times the size of the text.
    Null labels are ignored. With no labels, every score is 0.5. `options` are passed to `fit_ftrl`.
    """
    sample = sample_labelled_documents(docs, labels, max_rows).where(
        octet_length("text") <= max_bytes
    )
    metadata = (
        sample.select("draw", "label", octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    num_examples = np.searchsorted(
        np.cumsum(metadata["size"].to_numpy()), max_bytes, side="right"
    )
    if num_examples < len(metadata):
        sample = sample.where(col("draw") < metadata["draw"][num_examples].as_py())
    # Small partitions keep task results small, so executors don't have to retain large buffers.
    sample = sample.repartition(
        int(metadata["size"].to_numpy()[:num_examples].sum()) // _BYTES_PER_TASK + 1,
        "draw",
    )
    table = sample.select(
        "draw",
        map_texts(lambda: _extract_feature_lists, "array<int>").alias("features"),
    ).toArrow()
    examples = [
        table["features"][row].values.to_numpy()
        for row in np.argsort(table["draw"].to_numpy())
    ]
    train_labels = metadata["label"].to_numpy()[:num_examples]
    return fit_ftrl(
        examples,
        train_labels,
        compute_feature_values(examples, train_labels),
        **options,
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    text_indices, features = extract_hashed_features(texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), features.astype(np.int32))


def compute_feature_values(
    examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute the positive value that each feature takes when present.

    The value grows with the absolute log-count ratio between the two classes (Wang and Manning, 2012),
    so the few discriminative words in a long text are learned faster than the many uninformative ones.
    Small ratios are mostly noise and are shrunk. One occurrence per class is subtracted to prevent
    label leakage through a text's own rare words.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.float32)
    toxic_prior = float(logistic(prior_log_odds(labels)))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    log_nontoxic, log_toxic = (
        np.log(np.maximum(n - 1, 0) / prior + _SMOOTHING)
        for n, prior in zip(counts, (1 - toxic_prior, toxic_prior))
    )
    log_ratio = np.abs(log_toxic - log_nontoxic)
    return _BASE_VALUE + log_ratio * log_ratio / (log_ratio + 1)


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    passes: int = 5,
    alpha: float = 0.6,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
) -> ToxicityModel:
    """Fit the model with online FTRL-Proximal updates.

    Each example is an array of distinct feature indices. Features are selected by the L1 penalty alone.
    """
    # The intercept is the last coordinate. It is present in every example and exempt from the L1 penalty.
    feature_values, intercept_index = np.append(feature_values, np.float32(1)), len(
        feature_values
    )
    prior = prior_log_odds(labels)
    z = np.zeros(len(feature_values))
    grad_sq_sum = np.zeros(len(feature_values))

    def compute_weights(indices: np.ndarray) -> np.ndarray:
        thresholded = np.maximum(
            np.abs(z[indices]) - l1 * (indices < intercept_index), 0
        )
        return (
            -np.sign(z[indices])
            * thresholded
            / ((beta + np.sqrt(grad_sq_sum[indices])) / alpha + l2)
        )

    for features, label in list(zip(examples, labels)) * passes:
        indices = np.append(features, intercept_index)
        weights = compute_weights(indices)
        x = feature_values[indices].astype(float)
        prev_sq_sum = grad_sq_sum[indices]
        gradient = (logistic(prior + (weights * x).sum()) - label) * x
        grad_sq_sum[indices] = prev_sq_sum + gradient**2
        z[indices] += (
            gradient
            - (np.sqrt(prev_sq_sum + gradient**2) - np.sqrt(prev_sq_sum))
            / alpha
            * weights
        )
    selected = np.append(
        np.flatnonzero((z[:intercept_index] > l1) | (z[:intercept_index] < -l1)),
        intercept_index,
    )
    *weights, intercept = compute_weights(selected) * feature_values[selected]
    return ToxicityModel(
        prior + float(intercept), selected[:-1].astype(np.int32), np.float32(weights)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a document is toxic, in one pass without a shuffle.

    The score depends only on the full text. Texts that are null, empty or have no words are scored by the
    intercept alone. All rows are preserved, empty input stays empty, and an existing `score` is overwritten.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged.

    A model with no weights cannot distinguish texts, so a warning is logged and all rows are returned.
    """
    if not len(model.weights):
        logging.getLogger(__name__).warning(
            "The toxicity model has learned nothing, so no document is dropped"
        )
        return docs
    return docs.where(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return map_texts(lambda: ToxicityModel(**broadcast_model.value).scorer(), "double")
