"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Each word is encoded as a binary vector with one dimension per (letter, occurrence number). One edit
changes at most two dimensions, and PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact
Set-Similarity Joins", 2006) guarantees that two such vectors share a signature. Words are joined on
their signatures, and each candidate pair is verified by comparing characters.

Letter counts cannot distinguish anagrams, so a large vocabulary has many signature collisions. Spark therefore
partitions the words into bounded-size tiles without losing any matching pair, and the join runs within each tile.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, lit, regexp_extract_all

from varloom.execution import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_for_compute,
    join_groups,
    total_bytes,
)
from varloom.functions import derive, aliased_columns
from varloom.functions.tally import rebatch_by_group
from varloom.functions.vectorized import expand_counts, flatten_strings
from varloom.llm.texts import hash_columns, sanitized_text_column

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_MAX_DISTANCE = 2
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters, with A-Z lowercased.

    `letters` is the body of a regex character class. Null and empty texts produce no rows, long texts are
    not truncated, duplicate rows are processed separately, and other columns are ignored.
    """
    word_col = explode(
        regexp_extract_all(
            sanitized_text_column(), lit(f"[{letters}]{{{min_length},}}"), 0
        )
    )
    ascii_lower_sql = f"translate(word, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}')"
    words = docs.select("doc_id", word_col.alias("word"))
    return derive(
        words,
        word=f"if(octet_length(word) = length(word), lower(word), {ascii_lower_sql})",
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each distinct non-null `word` that meets `min_length` and `min_count`, with its count `n`."""
    word_counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(*aliased_columns(n="count(1)"))
    )
    return word_counts.where(col("n") >= min_count)


def group_variants(words: DataFrame, ratio: int = 10, **options) -> DataFrame:
    """Map a vocabulary (distinct `word`, count `n`) to canonical spellings: word, form, root, n, n_near and form_n.

    `n_near` counts the word's neighbors: words one code point insertion, deletion or substitution away.
    The most frequent neighbor (ties go to the first in code point order) becomes the word's `form` if its
    count `form_n` is at least `ratio` times the word's; otherwise both are null. `root` is found by following
    `form` transitively, and may be the word itself. Rows with a null or empty word, or a null or non-positive
    count, are dropped. Other columns are ignored, and empty input returns no rows.
    `options` are passed to `find_one_edit_pairs`.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    words = checkpoint(
        words.selectExpr("word", "bigint(n) AS n").where("word != '' AND n > 0")
    )
    neighbor_stats = (
        find_one_edit_pairs(words, **options)
        .selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        .groupBy("word")
        .agg(
            *aliased_columns(
                n_near="count(1)", best="min(struct(-other_n AS rarity, other))"
            )
        )
    )
    with_forms = derive(
        words.join(neighbor_stats.hint("merge"), "word", "left"),
        n_near="coalesce(n_near, 0)",
        form=f"if(-best.rarity >= {ratio} * n, best.other, NULL)",
        form_n="if(form IS NULL, NULL, -best.rarity)",
    )
    with_forms = checkpoint(with_forms.drop("best"))
    canonical_words = derive(with_forms.where("form IS NULL"), root="word")
    resolved_words = canonical_words.unionByName(
        _with_roots(with_forms.where("form IS NOT NULL"))
    )
    return resolved_words.select("word", "form", "root", "n", "n_near", "form_n")


def _with_roots(variants: DataFrame) -> DataFrame:
    """Propagate each form's root to its variants until convergence.

    Chains are short because counts grow geometrically along them. Skew on the join key `form` is
    bounded by the number of possible single edits of a word.
    """
    variants = derive(variants, root="form")
    changed = True
    while changed:
        parent_roots = variants.selectExpr("word AS form", "root AS further").hint(
            "merge"
        )
        updated = derive(
            variants.join(parent_roots, "form", "left"),
            has_moved="further != root",
            root="nvl(further, root)",
        )
        updated, metrics = checkpoint_with_metrics(
            updated.drop("further"), moved="count_if(has_moved)"
        )
        variants = updated.drop("has_moved")
        changed = metrics["moved"]
    return variants


def find_one_edit_pairs(
    words: DataFrame, partitions: int = 1, parts: int = 6, tile_words: int = 2048
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as (word, n, other, other_n).

    Input words must be distinct and non-empty. `partitions` and `parts` set PartEnum's two partitioning
    levels. Like `tile_words`, they affect performance but not the result.
    """
    masks = build_signature_masks(partitions, parts)

    def join_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["tile"]):
            word_counts = batch.select(["word", "n"])
            for left, right in _find_one_edit_rows(batch, masks):
                columns = [
                    *word_counts.take(left).columns,
                    *word_counts.take(right).columns,
                ]
                yield pa.record_batch(columns, ["word", "n", "other", "other_n"])

    return (
        repartition_for_compute(_replicate_to_tiles(words, tile_words), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(join_within_tiles, _PAIR_SCHEMA)
    )


def _replicate_to_tiles(words: DataFrame, tile_words: int) -> DataFrame:
    """Replicate each word to every tile that could contain a word one edit away.

    A tile covers edits at positions [`low`, `high`) of a word of length `size`. It contains the words of
    length `size` or `size - 1` that share the prefix and suffix outside that range. The range starts as
    the whole word and is bisected until the tile has at most `tile_words` rows or covers one position.
    """
    tile_key_sql = "xxhash64(size, low, left(word, low), right(word, size - high))"
    split_range_sql = """if(group_size IS NULL,
        array(struct(low, high)),
        array(struct(low, int((low + high) / 2) AS high), struct(int((low + high) / 2) AS low, high)))"""
    tiled = derive(
        words,
        size="explode(array(length(word), length(word) + 1))",
        low="0",
        high="size",
        tile=tile_key_sql,
    )
    while True:
        tile_sizes = (
            tiled.where("high - low > 1")
            .groupBy("tile")
            .agg(*aliased_columns(group_size="count(1)"))
        )
        oversized_tiles, metrics = checkpoint_with_metrics(
            tile_sizes.where(f"group_size > {tile_words}"), size=total_bytes(tile_sizes)
        )
        if not metrics["size"]:
            return tiled
        flagged = join_groups(
            tiled, oversized_tiles, ["tile"], "word", metrics["size"], "left"
        )
        tiled = derive(
            flagged.selectExpr("word", "n", "size", f"inline({split_range_sql})"),
            tile=tile_key_sql,
        )


def build_signature_masks(partitions: int, parts: int) -> np.ndarray:
    """Build one bitmask per PartEnum signature, selecting its dimensions from the folded 64-bit vectors.

    If two vectors differ in two dimensions, some partition has at most `2 // partitions` differences.
    Each way of omitting that many parts from a partition defines a signature.
    """
    num_omitted = _MAX_DISTANCE // partitions
    if not num_omitted < parts <= 64 // partitions:
        raise ValueError(
            f"{partitions} partitions need from {num_omitted + 1} to {64 // partitions} parts each"
        )
    part_masks = [
        sum(1 << bit for bit in range(part, 64, partitions * parts))
        for part in range(partitions * parts)
    ]
    by_partition = (
        part_masks[start : start + parts] for start in range(0, len(part_masks), parts)
    )
    return np.array(
        [
            sum(subset)
            for masks in by_partition
            for subset in combinations(masks, parts - num_omitted)
        ],
        dtype=np.uint64,
    )


def _build_letter_vectors(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build each word's binary vector, XOR-folded to 64 bits. Folding never increases Hamming distance."""
    sorted_keys = np.sort(expand_counts(lengths)[0] << 21 | code_points)
    occurrences = np.arange(len(sorted_keys)) - np.searchsorted(
        sorted_keys, sorted_keys
    )
    dimensions = hash_columns(
        (sorted_keys & (1 << 21) - 1).view(np.uint64), occurrences.view(np.uint64)
    )
    return np.bitwise_xor.reduceat(
        1 << (dimensions >> 58), np.cumsum(lengths) - lengths
    )


def _find_one_edit_rows(
    batch: pa.RecordBatch, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs at edit distance 1.

    To avoid duplicates, a pair is emitted only for its first shared signature, in the tile covering its first mismatch.
    """
    code_points = np.frombuffer(
        flatten_strings(batch["word"])[0].tobytes().decode().encode("utf-32-le"),
        dtype="<u4",
    )
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    tile, size, low, high = (
        batch[name].to_numpy() for name in ("tile", "size", "low", "high")
    )
    vectors = _build_letter_vectors(code_points, lengths)
    ends = np.cumsum(lengths)
    for mask_index, mask in enumerate(masks):
        for left, right in _self_join_on_key(
            hash_columns(tile.view(np.uint64), vectors & mask)
        ):
            diff_bits = vectors[left] ^ vectors[right]
            candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= _MAX_DISTANCE)
            for previous_mask in masks[:mask_index]:
                candidates = candidates[diff_bits[candidates] & previous_mask != 0]
            left, right = left[candidates], right[candidates]
            min_len = np.minimum(lengths[left], lengths[right])
            max_len = np.maximum(lengths[left], lengths[right])
            prefix_len = _common_affix_length(
                code_points,
                ends[left] - lengths[left],
                ends[right] - lengths[right],
                1,
                min_len,
            )
            suffix_len = _common_affix_length(
                code_points, ends[left] - 1, ends[right] - 1, -1, min_len - prefix_len
            )
            is_match = (
                (prefix_len + suffix_len == max_len - 1)
                & (max_len == size[left])
                & (low[left] <= prefix_len)
                & (prefix_len < high[left])
            )
            yield left[is_match], right[is_match]


def _self_join_on_key(
    keys: np.ndarray, batch_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all row pairs with equal keys in bounded batches, using a sort-merge self-join."""
    order = np.argsort(keys)
    pair_counts = np.searchsorted(keys[order], keys[order], side="right") - np.arange(
        1, len(keys) + 1
    )
    for rows in np.split(
        np.arange(len(keys)),
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // batch_size)) + 1,
    ):
        left, offsets = expand_counts(pair_counts[rows])
        left += rows[0]
        yield order[left], order[left + offsets + 1]


def _common_affix_length(
    code_points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix (`step` 1) or suffix (`step` -1) lengths from these offsets, up to `max_lengths`."""
    match_lengths = np.zeros_like(max_lengths)
    active_pairs = np.flatnonzero(max_lengths)
    offset = 0
    while len(active_pairs):
        active_pairs = active_pairs[
            code_points[left[active_pairs] + offset * step]
            == code_points[right[active_pairs] + offset * step]
        ]
        offset += 1
        match_lengths[active_pairs] = offset
        active_pairs = active_pairs[max_lengths[active_pairs] > offset]
    return match_lengths
