"""Vectorized per-base operations on Arrow batches. Evaluating a Spark lambda per base is ten times slower."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from varloom.functions.quality import PHRED_OFFSET

IS_ACGT = np.isin(np.arange(256), list(b"ACGT"))

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_COMPLEMENT = np.zeros(256, dtype=np.uint8)
_COMPLEMENT[list(b"ACGT")] = list(b"TGCA")


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets. Nulls are treated as empty."""
    filled = strings.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def reverse_complements(reads: pa.Array) -> pa.Array:
    """Return the reverse complement of each upper-case read."""
    base_codes, offsets = flatten_strings(reads)
    buffers = offsets.astype(np.int32), base_codes.tobytes().translate(
        bytes.maketrans(b"ACGT", b"TGCA")
    )
    return pc.ascii_reverse(
        pa.StringArray.from_buffers(len(reads), *map(pa.py_buffer, buffers))
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row item counts into each item's row index and its 0-based position within that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Flag rows that differ from the previous row in any of `keys`, which must be non-null."""
    changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.append(True, np.any(changes, axis=0))


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches until each has at least `min_bytes`. The last may be smaller, but no batch is empty."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        if (pending_bytes := pending_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def bucket_by_size(sizes: np.ndarray, target_cells: int) -> Iterator[np.ndarray]:
    """Yield the indices of similarly sized rows in buckets of about `target_cells` cells after padding."""
    size_classes = np.ceil(2 * np.log2(np.maximum(sizes, 1)))
    for size_class in np.unique(size_classes):
        rows = np.flatnonzero(size_classes == size_class)
        rows_per_bucket = max(1, target_cells // max(1, int(sizes[rows].max())))
        for start in range(0, len(rows), rows_per_bucket):
            yield rows[start : start + rows_per_bucket]


def _sum_per_string(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.pad(values, (0, 1)), offsets[:-1], dtype=np.int32) * (
        np.diff(offsets) > 0
    )


def quality_sum(quals: Column | str, min_quality: int = 15) -> Column:
    """Sum the base qualities that are at least `min_quality`; 0 for null input."""

    def sum_qualities(batch: pa.Array) -> pa.Array:
        codes, offsets = flatten_strings(batch)
        return pa.array(
            _sum_per_string(
                (codes - PHRED_OFFSET) * (codes >= PHRED_OFFSET + min_quality), offsets
            )
        )

    return arrow_udf(sum_qualities, "int")(quals)


def base_counts(bases: Column | str, quals: Column | str) -> Column:
    """Count the bases of an upper-case read that are G or C (`gc`), at least Q20 (`q20`) and at least Q30 (`q30`)."""

    def count_bases(reads: pa.Array, qualities: pa.Array) -> pa.Array:
        (chars, offsets), (codes, _) = flatten_strings(reads), flatten_strings(
            qualities
        )
        masks = (
            (chars == ord("G")) | (chars == ord("C")),
            codes >= PHRED_OFFSET + 20,
            codes >= PHRED_OFFSET + 30,
        )
        return pa.StructArray.from_arrays(
            [_sum_per_string(mask, offsets) for mask in masks], ["gc", "q20", "q30"]
        )

    return arrow_udf(count_bases, "struct<gc int, q20 int, q30 int>")(bases, quals)


def quality_windows(quals: Column | str, window_size: int, min_quality: int) -> Column:
    """Return the 1-based end positions of a read's `first_poor` and `last_good` sliding windows; null if absent.

    A window of `window_size` bases is good if its mean quality is at least `min_quality`.
    """

    def find_windows(batch: pa.Array) -> pa.Array:
        codes, offsets = flatten_strings(batch)
        starts, ends = offsets[:-1], offsets[1:]
        prefix_sums = np.cumulative_sum(codes, dtype=np.int64, include_initial=True)
        is_good = prefix_sums[window_size:] - prefix_sums[
            :-window_size
        ] >= window_size * (min_quality + PHRED_OFFSET)
        poor = np.append(np.flatnonzero(~is_good), len(codes)) + window_size
        good = np.append(-1, np.flatnonzero(is_good) + window_size)
        window_ends = (
            poor[np.searchsorted(poor, starts + window_size)],
            good[np.searchsorted(good, ends, side="right") - 1],
        )
        fields = [
            pa.array(
                (end - starts).astype(np.int32),
                mask=(end < starts + window_size) | (end > ends),
            )
            for end in window_ends
        ]
        return pa.StructArray.from_arrays(fields, ["first_poor", "last_good"])

    return arrow_udf(find_windows, "struct<first_poor int, last_good int>")(quals)


def mask_poor_bases(
    bases: Column | str, quals: Column | str, min_quality: int
) -> Column:
    """Replace each base whose quality is below `min_quality` with N."""

    def mask_bases(reads: pa.Array, qualities: pa.Array) -> pa.Array:
        base_codes, offsets = flatten_strings(reads)
        masked = np.where(
            flatten_strings(qualities)[0] < PHRED_OFFSET + min_quality,
            np.uint8(ord("N")),
            base_codes,
        )
        return pa.StringArray.from_buffers(
            len(reads), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(masked)
        )

    return arrow_udf(mask_bases, "string")(bases, quals)


def compare_bases(left: Column | str, right: Column | str) -> Column:
    """Count positions where two equal-length upper-case sequences both have ACGT (`compared`), and `mismatches` there."""

    def compare(left_seqs: pa.Array, right_seqs: pa.Array) -> pa.Array:
        (left_codes, offsets), (right_codes, _) = flatten_strings(
            left_seqs
        ), flatten_strings(right_seqs)
        is_acgt = IS_ACGT[left_codes] & IS_ACGT[right_codes]
        counts = [
            _sum_per_string(is_acgt, offsets),
            _sum_per_string(is_acgt & (left_codes != right_codes), offsets),
        ]
        return pa.StructArray.from_arrays(counts, ["compared", "mismatches"])

    return arrow_udf(compare, "struct<compared int, mismatches int>")(left, right)


def count_by_cycle(reads: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Aggregate `quality_sum` and base counts per key and `cycle_no`. Reads must be upper-case and sorted by `keys`."""
    (bases, offsets), (quals, _) = flatten_strings(reads["bases"]), flatten_strings(
        reads["quals"]
    )
    lengths = np.diff(offsets)
    is_group_start = group_start_mask(reads, keys)
    cycle_counts = np.maximum.reduceat(lengths, np.flatnonzero(is_group_start))
    start_bins = (np.cumsum(cycle_counts) - cycle_counts)[np.cumsum(is_group_start) - 1]
    bins = np.repeat(start_bins - offsets[:-1], lengths) + np.arange(len(bases))
    group_ids, cycle = expand_counts(cycle_counts)
    columns = {
        key: reads[key].take(np.flatnonzero(is_group_start)[group_ids]) for key in keys
    }
    columns |= {
        "cycle_no": cycle.astype(np.int32) + 1,
        "quality_sum": np.bincount(bins, quals - PHRED_OFFSET).astype(np.int64),
    }
    return pa.record_batch(
        columns
        | {
            base: np.bincount(bins[bases == ord(base)], minlength=len(cycle))
            for base in "ACGTN"
        }
    )


def overrepresented_kmers(
    reads: pa.RecordBatch, keys: Sequence[str], k: int, read_fraction: float
) -> pa.RecordBatch:
    """Return each k-mer (`word`) with the `excess` of its count over `read_fraction` of its group's read count.

    Reads must be upper-case and sorted by `keys`.
    """
    (base_codes, offsets), is_group_start = flatten_strings(
        reads["bases"]
    ), group_start_mask(reads, keys)
    (read_idx, read_pos), group_ids = (
        expand_counts(np.diff(offsets)),
        np.cumsum(is_group_start) - 1,
    )
    kmers, is_valid = group_ids[read_idx], read_pos + k <= np.diff(offsets)[read_idx]
    padded = np.pad(base_codes, (0, k))
    for i in range(k):
        # The second and third lowest bits of the ASCII code encode A, C, T and G as 0 to 3.
        kmers = kmers << 2 | padded[i : i + len(base_codes)] >> 1 & 3
        is_valid &= IS_ACGT[padded[i : i + len(base_codes)]]
    kmers, counts = np.unique(kmers[is_valid], return_counts=True)
    excess = (
        counts
        - (read_fraction * np.bincount(group_ids)).astype(np.int64)[kmers >> 2 * k]
    )
    kmers, excess = kmers[excess > 0], excess[excess > 0]
    decoded = np.frombuffer(b"ACTG", dtype=np.uint8)[
        kmers[:, None] >> 2 * np.arange(k)[::-1] & 3
    ]
    columns = {
        key: reads[key].take(np.flatnonzero(is_group_start)[kmers >> 2 * k])
        for key in keys
    }
    decoded = pa.array(decoded.view(f"S{k}").ravel(), pa.binary()).cast(pa.string())
    return pa.record_batch(columns | {"word": decoded, "excess": excess})


def fragment_length(
    mate1: Column | str, mate2: Column | str, min_overlap: int, max_mismatches: int
) -> Column:
    """Return the largest n for which the first n bases of two upper-case mates are reverse complements.

    N always counts as a mismatch. The result is null if no n of at least `min_overlap` matches.
    """

    def find_longest_overlap(mate1_reads: pa.Array, mate2_reads: pa.Array) -> pa.Array:
        forward, forward_offsets = flatten_strings(mate1_reads)
        reverse, reverse_offsets = flatten_strings(mate2_reads)
        left = _words(forward)
        right = _words(_COMPLEMENT[reverse[::-1]])
        max_overlaps = np.minimum(np.diff(forward_offsets), np.diff(reverse_offsets))
        best_overlaps = np.zeros(len(max_overlaps), dtype=np.int32)
        for bucket in bucket_by_size(max_overlaps, 1 << 19):
            is_candidate = (
                np.arange(min_overlap, max_overlaps[bucket].max() + 1)
                <= max_overlaps[bucket, None]
            )
            row, extra_length = np.nonzero(is_candidate)
            pair_idx = bucket[row]
            overlap = extra_length + min_overlap
            mismatches = np.zeros(len(pair_idx), dtype=np.int32)
            num_compared = 0
            # Compare all candidate overlaps eight bases at a time; nearly all are pruned in the first iteration.
            while len(pair_idx):
                right_start = len(reverse) - reverse_offsets[pair_idx] - overlap
                difference = (
                    left[forward_offsets[pair_idx] + num_compared]
                    ^ right[right_start + num_compared]
                )
                difference &= _BYTE_MASKS[np.minimum(overlap - num_compared, 8)]
                mismatches += np.bitwise_count(
                    (difference.view(np.uint8) != 0).view(np.uint64)
                )
                num_compared += 8
                is_valid = mismatches <= max_mismatches
                is_finished = overlap <= num_compared
                np.maximum.at(
                    best_overlaps,
                    pair_idx[is_valid & is_finished],
                    overlap[is_valid & is_finished],
                )
                remaining = np.flatnonzero(is_valid & ~is_finished)
                pair_idx = pair_idx[remaining]
                overlap = overlap[remaining]
                mismatches = mismatches[remaining]
        return pa.array(best_overlaps, mask=best_overlaps == 0)

    return arrow_udf(find_longest_overlap, "int")(mate1, mate2)


def _words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
