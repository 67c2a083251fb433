"""Map-side variant calling on Arrow batches: aggregate bases by position, and collapse positions into runs."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varloom.functions.vectorized import IS_ACGT, flatten_strings, group_start_mask

_ASCII_CHARS = pa.array([chr(code) for code in range(128)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def tally_segments(
    segments: pa.RecordBatch,
    keys: Sequence[str],
    weights: Mapping[str, np.ndarray],
    variants_only: bool,
) -> pa.RecordBatch:
    """Aggregate segments, sorted by `keys` and `start_pos`, into one row per position with `ref` and `others` sums.

    `weights` maps each sum's name to a lookup table of per-base weights, indexed by quality character and
    then strand. A base with zero weight in every table does not count as an observation.
    """
    (bases, offsets), (quals, _), (expected, _) = (
        flatten_strings(segments[name]) for name in ("bases", "quals", "expected")
    )
    lengths = np.diff(offsets)
    starts = segments["start_pos"].to_numpy()
    start_bins = _packed_offsets(starts, lengths, group_start_mask(segments, keys))
    bins = np.repeat(start_bins - offsets[:-1], lengths) + np.arange(len(bases))
    weight_idx = 2 * quals.astype(np.intp) + np.repeat(
        segments["is_reverse"].to_numpy(zero_copy_only=False), lengths
    )
    is_usable = (
        IS_ACGT[bases]
        & IS_ACGT[expected]
        & np.any(list(weights.values()), axis=0).take(weight_idx)
    )

    alleles = pa.array(
        sorted({*"ACGT", *segments["indel"].drop_null().unique().to_pylist()})
    )
    indel_ids = pc.index_in(segments["indel"], alleles).fill_null(-1).to_numpy()
    is_alt = bases != expected
    is_alt[offsets[1:][indel_ids >= 0] - 1] = True
    ref_idx = np.flatnonzero(is_usable & ~is_alt)
    alt_idx = np.flatnonzero(is_usable & is_alt)
    rows = np.searchsorted(offsets, alt_idx, side="right") - 1
    allele_ids = pc.index_in(_ASCII_CHARS.take(bases[alt_idx]), alleles).to_numpy()
    allele_ids = np.where(
        (indel_ids[rows] >= 0) & (alt_idx + 1 == offsets[rows + 1]),
        indel_ids[rows],
        allele_ids,
    )
    alt_keys, alt_key_idx = np.unique(
        bins[alt_idx] * len(alleles) + allele_ids, return_inverse=True
    )

    ref_bases = np.zeros(bins.max() + 1, dtype=np.uint8)
    selected = alt_idx if variants_only else is_usable
    ref_bases[bins[selected]] = expected[selected]
    output_bins = np.flatnonzero(ref_bases)
    ref_bins = bins[ref_idx]
    ref_weight_idx = weight_idx[ref_idx]
    ref_sums = [
        np.bincount(ref_bins, table.take(ref_weight_idx), len(ref_bases))[output_bins]
        for table in weights.values()
    ]
    alt_sums = [
        np.bincount(alt_key_idx, table.take(weight_idx[alt_idx]))
        for table in weights.values()
    ]

    def build_struct(allele: pa.Array, sums: list[np.ndarray]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [allele, *(total.astype(float) for total in sums)], ["allele", *weights]
        )

    segment_idx = np.searchsorted(start_bins, output_bins, side="right") - 1
    alt_offsets = np.append(
        np.searchsorted(alt_keys // len(alleles), output_bins), len(alt_keys)
    ).astype(np.int32)
    columns = {
        "pos": starts[segment_idx] + output_bins - start_bins[segment_idx] + 1,
        "ref": build_struct(_ASCII_CHARS.take(ref_bases[output_bins]), ref_sums),
        "others": pa.ListArray.from_arrays(
            alt_offsets, build_struct(alleles.take(alt_keys % len(alleles)), alt_sums)
        ),
    }
    return pa.record_batch(
        {key: segments[key].take(segment_idx) for key in keys} | columns
    )


def _packed_offsets(
    starts: np.ndarray, lengths: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Assign contiguous indices to the covered positions of all groups, and return each segment's first index."""
    deltas = np.where(is_group_start, lengths.max(), np.diff(starts, prepend=starts[0]))
    global_starts = np.cumsum(deltas)
    gaps = np.maximum(
        global_starts
        - np.append(0, np.maximum.accumulate(global_starts + lengths)[:-1]),
        0,
    )
    return global_starts - np.cumsum(gaps)


def collapse_reference_runs(
    positions: pa.RecordBatch,
    keys: Sequence[str],
    band: np.ndarray,
    min_fields: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Collapse adjacent REF-only positions in the same `band` into their first row, summarized in a `run` struct.

    The struct holds the run's `end_pos`, the minimum of each array in `min_fields`, and a `depths` histogram of
    `positions` per `dp`. A variant position, or one that a deletion may cover, keeps its row with a null `run`.

    `previous_end` is the end position of the previous output row in the group. `is_whole` is true if neither
    the run nor the gap before it, whose band is 0, can extend into a neighbour.
    """
    pos = positions["pos"].to_numpy()
    depth = positions["ref"].field("reads").to_numpy().astype(np.int64)
    is_group_start = group_start_mask(positions, keys)
    is_candidate = _candidate_site_mask(positions, is_group_start)
    is_run_start = (
        is_group_start
        | is_candidate
        | np.append(
            True, (np.diff(pos) != 1) | (np.diff(band) != 0) | is_candidate[:-1]
        )
    )
    run_starts = np.flatnonzero(is_run_start)
    depth_range = int(depth.max()) + 1
    depth_keys, counts = np.unique(
        (np.cumsum(is_run_start) - 1) * depth_range + depth, return_counts=True
    )
    depths = pa.StructArray.from_arrays(
        [(depth_keys % depth_range).astype(np.int32), counts], ["dp", "positions"]
    )
    offsets = np.searchsorted(
        depth_keys // depth_range, np.arange(len(run_starts) + 1)
    ).astype(np.int32)
    fields = {
        name: np.minimum.reduceat(values, run_starts)
        for name, values in min_fields.items()
    }
    fields |= {
        "end_pos": np.maximum.reduceat(pos, run_starts),
        "depths": pa.ListArray.from_arrays(offsets, depths),
    }
    is_run = ~is_candidate[run_starts]
    is_first = is_group_start[run_starts]
    is_banded = band[run_starts] != 0
    fields["previous_end"] = pa.array(np.roll(fields["end_pos"], 1), mask=is_first)
    fields["is_whole"] = (
        is_banded
        & ~is_first
        & np.roll(is_run & is_banded, 1)
        & np.roll(is_run & ~is_first, -1)
    )
    run = pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(is_candidate[run_starts])
    )
    return positions.take(run_starts).append_column("run", run)


def _candidate_site_mask(
    positions: pa.RecordBatch, is_group_start: np.ndarray
) -> np.ndarray:
    """Flag positions a variant's REF may cover: those spanned by an observed allele or an earlier piece's deletion."""
    pos = positions["pos"].to_numpy()
    alts = positions["others"]
    alleles = alts.flatten().field("allele")
    rows = alts.value_parent_indices().to_numpy()
    ref_lengths = pc.if_else(
        pc.starts_with(alleles, "-"), pc.binary_length(alleles), 1
    ).to_numpy()
    global_pos = pos + np.cumsum(is_group_start) * (
        pos.max() + ref_lengths.max(initial=0)
    )
    ends = np.zeros_like(global_pos)
    np.maximum.at(ends, rows, global_pos[rows] + ref_lengths)
    overhang_end = (
        positions["piece_start"].to_numpy() + positions["overhang"].to_numpy()
    )
    return (global_pos < np.maximum.accumulate(ends)) | (pos <= overhang_end)
