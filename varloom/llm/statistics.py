"""Language-agnostic text statistics (counts and ratios) used as features by both quality models."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from varloom.functions.vectorized import flatten_strings
from varloom.llm.labelled import sample_labelled_documents
from varloom.llm.texts import factorize, map_texts, split_words

# Character classes are defined by their UTF-8 lead bytes. All non-ASCII characters count as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)) + _UTF8_LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,",
    "n_exclamations": b"!",
}
_SHORT_WORD_LENGTH = 3

# Each feature is a ratio of two counts: (numerator, denominator).
FEATURES = {
    "words": ("n_words", "one"),
    "words_per_line": ("n_words", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact per-text counts, keyed by name. For a text with no words, all are 0 except `one`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a trigram that occurs at least twice in the text.
    """
    words = split_words(texts)
    codes, vocabulary = factorize(words.values)
    # A term is a distinct (text, word) pair.
    terms, term_keys = factorize(words.owners << 32 | codes)
    term_text_indices, term_codes = np.divmod(term_keys.to_numpy(), 1 << 32)
    term_freqs = np.bincount(terms)

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    word_stats = _count_characters(vocabulary)
    word_stats["n_letterless_words"] = word_stats["n_letters"] == 0
    word_stats["n_short_words"] = (word_stats["n_letters"] > 0) & (
        word_stats["word_chars"] <= _SHORT_WORD_LENGTH
    )
    counts = {
        name: sum_by_text(term_text_indices, values[term_codes] * term_freqs)
        for name, values in word_stats.items()
    }

    top_word_repeats = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(top_word_repeats, term_text_indices, term_freqs - 1)
    line_keys = _build_line_keys(texts)
    return counts | {
        "one": np.ones(len(texts), dtype=np.int64),
        "n_words": words.counts,
        "n_distinct_words": sum_by_text(term_text_indices),
        "n_top_word_repeats": top_word_repeats,
        "n_repeat_words": sum_by_text(
            words.owners[_in_repeated_window(terms, words.owners)]
        ),
        "n_lines": sum_by_text(line_keys >> 32),
        "n_dup_lines": sum_by_text(line_keys >> 32)
        - sum_by_text(np.unique(line_keys) >> 32),
    }


def _count_characters(words: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_strings(words)
    return {
        name: np.add.reduceat(
            np.isin(np.arange(256), list(lead_bytes))[data],
            offsets[:-1],
            dtype=np.int32,
        )
        for name, lead_bytes in _CHARACTER_CLASSES.items()
    }


def _in_repeated_window(terms: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag the words covered by a repeated trigram. N-grams are extended one word at a time, pruning unique ones."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngrams = terms[starts]
    for offset in (1, 2):
        ngrams, _ = factorize(ngrams << 32 | terms[starts + offset])
        is_repeated = np.bincount(ngrams)[ngrams] > 1
        starts = starts[is_repeated]
        ngrams = ngrams[is_repeated]
    covered = np.zeros(len(terms), dtype=bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered


def _build_line_keys(texts: pa.Array) -> np.ndarray:
    """Build a key for each non-blank line: the text index in the high 32 bits and a content code in the low 32."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return (
        pc.list_parent_indices(lines_by_text).to_numpy() << 32 | factorize(lines)[0]
    )[has_word]


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per `FEATURES` entry. A zero denominator gives 0."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in FEATURES.values()
        ]
    )


def collect_labelled_features(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of a `sample_labelled_documents` sample. Texts stay on the executors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(count_statistics(texts))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), matrix.ravel()
        )

    sample = sample_labelled_documents(docs, labels, max_rows)
    table = sample.select(
        "draw",
        "label",
        map_texts(lambda: extract_features, "array<double>").alias("features"),
    ).toArrow()
    table = table.sort_by("draw")
    return (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES)),
        table["label"].to_numpy(),
    )


def compute_quantile_edges(features: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Compute the edges of up to `max_bins` quantile bins per feature. Edges are midpoints between observed values."""
    edges = []
    for column in features.T:
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.unique(
            np.searchsorted(
                np.cumsum(counts), np.arange(1, max_bins) * len(column) / max_bins
            )
        )
        split_indices = split_indices[split_indices < len(values) - 1]
        edges.append((values[split_indices] + values[split_indices + 1]) / 2)
    return edges


def assign_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of every value, with one row per feature. A value on an edge falls in the lower bin."""
    return np.array(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T, strict=True)
        ]
    )
