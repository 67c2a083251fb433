"""Compute the read pileup at each position in the core intervals.

The core intervals are split into pieces of at most one page. Reads are split at the same boundaries
into segments that include their reference bases, and are shuffled as segments. Reads are never
exploded to one row per base, except at the sites that a caller requests.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.execution import (
    can_broadcast,
    checkpoint_with_metrics,
    repartition_for_compute,
    join_groups,
    total_bytes,
    union_all,
)
from varloom.functions import derive, flags, aliased_columns
from varloom.functions.cigar import END_POS, operation_lengths
from varloom.functions.flags import IS_MAPPED, IS_PRIMARY, IS_REVERSE, has_none
from varloom.functions.quality import PHRED_OFFSET
from varloom.functions.tally import tally_segments, rebatch_by_group
from varloom.operators.alignments import BLOCK_SPAN, explode_aligned_blocks
from varloom.operators.genome import Genome
from varloom.operators.intervals import (
    POSITION,
    merge_within_bins,
    overlap_size,
    with_bins,
)

PAGE_SIZE = 2048
PIECE_KEYS = ["piece_start", "chrom", "sample_name"]
PAGE_SLICE_KEYS = ["sample_name", "chrom", "bin", "slice"]
HOT_PAGE_THRESHOLD = 20_000

# Maps arrays of adjusted base qualities and reverse-strand flags to the weight of each observation.
WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PIECE_SPAN_COLUMNS = ("piece_start", "piece_end")
_STRIPE_SIZE = 128
_HAS_BASES = "bases IS NOT NULL AND quals IS NOT NULL"


@dataclass(frozen=True)
class EvidenceSettings:
    """Read and base quality thresholds. Qualities below `trusted_quality` are replaced by `doubtful_quality`."""

    min_mapq: int = 20
    min_quality: int = 10
    trusted_quality: int = 18
    doubtful_quality: int = 6


@dataclass(frozen=True)
class PositionAggregator:
    """Merges the positions of complete pieces in the Python worker, and adds the columns in `added_schema`.

    Its input also includes each piece's `overhang`, the longest deletion in any read overlapping the page.
    """

    merge: Callable[[pa.RecordBatch], pa.RecordBatch]
    added_schema: str


class Pileup:
    """A pileup of alignments over the core intervals.

    A page on which a sample has more than `hot_page_threshold` reads is pre-aggregated on the map side,
    so that no single task receives all reads at a high-depth locus. Depth is never capped.
    """

    def __init__(
        self,
        alignments: DataFrame,
        genome: Genome,
        core_intervals: DataFrame,
        evidence: EvidenceSettings = EvidenceSettings(),
        hot_page_threshold: int = HOT_PAGE_THRESHOLD,
    ):
        self.alignments = alignments
        self.genome = genome
        self._core = core_intervals
        self._evidence = evidence
        self._hot_reads = hot_page_threshold
        is_usable = f"{IS_MAPPED} AND {IS_PRIMARY} AND {has_none(flags.QC_FAIL | flags.DUPLICATE)}"
        self.reads = alignments.where(f"{is_usable} AND mapq >= {evidence.min_mapq}")

    def _reads_by_page(self) -> DataFrame:
        return derive(with_bins(self.reads, PAGE_SIZE, ("pos - 1", END_POS)), slice="0")

    def _on_pages(
        self, read_columns: list[str], pieces: DataFrame, pieces_bytes: int
    ) -> DataFrame:
        """Join the reads' aligned blocks, with `read_columns`, to the pieces of the pages that they overlap."""
        blocks = with_bins(
            explode_aligned_blocks(self.reads.where(_HAS_BASES), *read_columns),
            PAGE_SIZE,
            BLOCK_SPAN,
        )
        return join_groups(blocks, pieces, ["chrom", "bin"], "read_name", pieces_bytes)

    def _by_piece(self, segments: DataFrame, tally: "_Tally") -> DataFrame:
        return tally.of_partitions(repartition_for_compute(segments, *PIECE_KEYS))

    @cached_property
    def _measured_pieces(self) -> tuple[DataFrame, dict]:
        """The checkpointed pieces of the core intervals, and their metrics.

        Pieces with reads include their reference bases, extended by the length of their longest deletion.
        """
        in_bounds = self.genome.with_contig(self._core).where(
            "start_pos < contig_length"
        )
        pieces = merge_within_bins(
            derive(in_bounds, end_pos="least(end_pos, contig_length)"), PAGE_SIZE
        )
        max_deletion_length = (
            f"max(if(contains(cigar, 'D'), array_max({operation_lengths('D')}), 0))"
        )
        page_stats = (
            self._reads_by_page()
            .groupBy(*PAGE_SLICE_KEYS)
            .agg(
                *aliased_columns(
                    reads="count(*)",
                    overhang=max_deletion_length,
                    is_hot=f"count(*) > {self._hot_reads} OR slice > 0",
                )
            )
            .groupBy("chrom", "bin")
            .agg(
                *aliased_columns(
                    group_size="sum(reads)",
                    is_hot="any(is_hot)",
                    overhang="max(overhang)",
                )
            )
        )
        pieces_with_stats = pieces.join(
            page_stats, ["chrom", "bin"], "left"
        ).selectExpr(
            "chrom",
            "bin",
            "start_pos AS piece_start",
            "end_pos AS piece_end",
            "group_size",
            "is_hot",
            "overhang",
        )
        pieces_with_bases = self.genome.fetch(
            repartition_for_compute(pieces_with_stats, "chrom", "piece_start"),
            ("piece_start", "coalesce(piece_end + overhang, piece_start)"),
            "piece_bases",
        )
        pieces_with_bases = derive(
            pieces_with_bases, piece_bases="cast(upper(piece_bases) AS binary)"
        )
        return checkpoint_with_metrics(
            pieces_with_bases,
            size=total_bytes(pieces_with_bases),
            hot="count_if(is_hot)",
        )

    @property
    def pieces(self) -> DataFrame:
        """The disjoint pieces of the core intervals, clipped to the genome, from `piece_start` to `piece_end`."""
        return self._measured_pieces[0]

    def _segments(self, pieces: DataFrame, pieces_bytes: int) -> DataFrame:
        """Return the aligned blocks clipped to the pieces, each with its reference bases in `expected`.

        `skipped` is the segment's offset in the read, and `indel` is the indel allele, if any, after its last base.
        """
        read_columns = [
            "sample_name",
            "read_name",
            "chrom",
            "mapq",
            f"{IS_REVERSE} AS is_reverse",
            "cast(upper(bases) AS binary) AS bases",
            "cast(quals AS binary) AS quals",
        ]
        indel = """CASE
            WHEN block_start + block_size > piece_end THEN NULL
            WHEN inserted > 0 THEN concat('+', string(substr(bases, skipped + size + 1, inserted)))
            WHEN deleted > 0 THEN concat('-', string(substr(piece_bases, in_piece + size + 1, deleted))) END"""
        size = overlap_size(BLOCK_SPAN, _PIECE_SPAN_COLUMNS)
        return derive(
            self._on_pages(read_columns, pieces, pieces_bytes).where(f"{size} > 0"),
            start_pos="greatest(block_start, piece_start)",
            size=size,
            read_length="length(bases)",
            skipped="read_offset + start_pos - block_start",
            in_piece="start_pos - piece_start",
            indel=indel,
            bases="substr(bases, skipped + 1, size)",
            quals="substr(quals, skipped + 1, size)",
            expected="substr(piece_bases, in_piece + 1, size)",
        )

    def tally(
        self,
        varying_only: bool = False,
        aggregator: PositionAggregator | None = None,
        **weights: WeightFunction,
    ) -> DataFrame:
        """Return one row per sample and observed position, with the summed weights of each allele.

        With `varying_only`, keep only the positions where a read differs from the reference.
        `ref` and each of the sorted `others` hold an `allele` and its sum of each weight. An allele
        is a base, '+' and inserted bases, or '-' and deleted bases. Hot pages use partial aggregation,
        so they bypass the `aggregator` and have nulls in its columns.
        """
        quality, is_reverse = np.meshgrid(
            np.arange(256) - PHRED_OFFSET, [False, True], indexing="ij"
        )
        adjusted_quality = np.where(
            quality < self._evidence.trusted_quality,
            self._evidence.doubtful_quality,
            quality,
        )
        weight_tables = {
            name: (quality >= self._evidence.min_quality)
            * 1.0
            * weight_fn(adjusted_quality, is_reverse)
            for name, weight_fn in weights.items()
        }
        pieces, metrics = self._measured_pieces
        segments = self._segments(pieces.where("NOT is_hot"), metrics["size"])
        positions = self._by_piece(
            segments, _Tally(weight_tables, varying_only, aggregator)
        )
        if metrics["hot"]:
            hot_segments = self._segments(pieces.where("is_hot"), metrics["size"])
            partial_counts = _Tally(weight_tables).of_partitions(
                hot_segments, in_parts=True
            )
            hot_positions = _merge_partial_counts(partial_counts, list(weights))
            positions = union_all(
                positions,
                (
                    hot_positions.where("size(others) > 0")
                    if varying_only
                    else hot_positions
                ),
            )
        return positions

    def allele_counts(self) -> DataFrame:
        """Count observations by strand for each sample, position and allele, and sum their adjusted qualities."""
        weights = {
            "forward_count": lambda quality, is_reverse: ~is_reverse,
            "reverse_count": lambda quality, is_reverse: is_reverse,
            "quality_sum": lambda quality, is_reverse: quality,
        }
        return (
            self.tally(**weights)
            .selectExpr(
                "sample_name",
                "chrom",
                "pos",
                "ref.allele AS ref_base",
                "inline(concat(array(ref), others))",
            )
            .where("forward_count + reverse_count > 0")
            .selectExpr(
                "sample_name",
                "chrom",
                "pos",
                "allele",
                "ref_base",
                *(f"bigint({name}) AS {name}" for name in weights),
            )
        )

    def observations_at(self, sites: DataFrame) -> DataFrame:
        """Return one row per read at each `chrom` and `pos` in `sites`."""
        sites_by_page = with_bins(sites, PAGE_SIZE, POSITION).groupBy("chrom", "bin")
        stripe_starts = (
            f"sequence(piece_start, piece_end + {_STRIPE_SIZE}, {_STRIPE_SIZE})"
        )
        indexed_pieces = derive(
            self.pieces.join(
                sites_by_page.agg(
                    *aliased_columns(sites="sort_array(collect_set(pos))")
                ),
                ["chrom", "bin"],
            ),
            sites_before=f"transform({stripe_starts}, start -> size(filter(sites, site -> site <= start)))",
        )
        indexed_pieces, metrics = checkpoint_with_metrics(
            indexed_pieces, size=total_bytes(indexed_pieces)
        )
        # Limit each segment's candidate sites to the stripes of its piece that it overlaps.
        candidates = derive(
            self._segments(indexed_pieces, metrics["size"]),
            first=f"sites_before[int(in_piece div {_STRIPE_SIZE})]",
            last=f"sites_before[int((in_piece + size) div {_STRIPE_SIZE}) + 1]",
            pos="explode(slice(sites, first + 1, last - first))",
            place="pos - start_pos",
        )
        observations = derive(
            candidates.where("place BETWEEN 1 AND size"),
            base="string(substr(bases, place, 1))",
            ref_base="string(substr(expected, place, 1))",
            quality=f"ascii(string(substr(quals, place, 1))) - {PHRED_OFFSET}",
            allele="if(place = size AND indel IS NOT NULL, indel, base)",
            is_ref="allele = ref_base",
            end_distance="least(skipped + place - 1, read_length - skipped - place)",
        )
        is_usable = f"quality >= {self._evidence.min_quality} AND contains('ACGT', base) AND contains('ACGT', ref_base)"
        return observations.where(is_usable).select(
            "sample_name",
            "read_name",
            "chrom",
            "pos",
            "allele",
            "is_ref",
            "is_reverse",
            "mapq",
            "end_distance",
        )


class PagedPileup(Pileup):
    """A pileup over `read_paged` rows, which are already bucketed by sample and page and need no shuffle."""

    def _reads_by_page(self) -> DataFrame:
        return self.reads

    def _on_pages(
        self, read_columns: list[str], pieces: DataFrame, pieces_bytes: int
    ) -> DataFrame:
        """Join aligned blocks to pieces. Pieces too large to broadcast are shuffled to the matching buckets."""
        blocks = explode_aligned_blocks(
            self.reads.where(_HAS_BASES), *read_columns, "bin", "slice"
        )
        if can_broadcast(blocks.sparkSession, pieces_bytes):
            return blocks.join(pieces.hint("broadcast"), ["chrom", "bin"])
        slices = self.reads.select(*PAGE_SLICE_KEYS).distinct()
        pieces_by_slice = join_groups(
            slices, pieces, ["chrom", "bin"], "sample_name, slice", pieces_bytes
        )
        return blocks.join(pieces_by_slice.hint("merge"), PAGE_SLICE_KEYS)

    def _by_piece(self, segments: DataFrame, tally: "_Tally") -> DataFrame:
        def tally_page(table: pa.Table) -> pa.Table:
            sorted_table = table.sort_by([("start_pos", "ascending")]).combine_chunks()
            return pa.Table.from_batches(
                [*tally(sorted_table.to_batches())] or [pa.record_batch({})]
            )

        projected = segments.select("bin", "slice", *tally.columns)
        return projected.groupBy(*PAGE_SLICE_KEYS).applyInArrow(
            tally_page, tally.schema
        )


@dataclass(frozen=True)
class _Tally:
    """Aggregates batches of sorted segments into per-position sums."""

    tables: dict[str, np.ndarray]
    varying_only: bool = False
    condenser: PositionAggregator | None = None

    @property
    def keys(self) -> list[str]:
        return [*PIECE_KEYS, "overhang"] if self.condenser else PIECE_KEYS

    @property
    def columns(self) -> list[str]:
        return [
            *self.keys,
            "start_pos",
            "is_reverse",
            "bases",
            "quals",
            "expected",
            "indel",
        ]

    @property
    def schema(self) -> str:
        sums_type = f"struct<allele string, {', '.join(f'{name} double' for name in self.tables)}>"
        schema = f"piece_start bigint, chrom string, sample_name string, pos bigint, ref {sums_type}, others array<{sums_type}>"
        return f"{schema}, {self.condenser.added_schema}" if self.condenser else schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if positions := tally_segments(
                batch, self.keys, self.tables, self.varying_only
            ):
                yield (
                    self.condenser.merge(positions).drop_columns("overhang")
                    if self.condenser
                    else positions
                )

    def of_partitions(self, segments: DataFrame, in_parts: bool = False) -> DataFrame:
        """Aggregate each partition's segments into one row per position, or per position and batch if `in_parts`."""

        def tally_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self(batches if in_parts else rebatch_by_group(batches, PIECE_KEYS))

        return (
            segments.select(*self.columns)
            .sortWithinPartitions(*PIECE_KEYS, "start_pos")
            .mapInArrow(tally_partition, self.schema)
        )


def _merge_partial_counts(
    partial_counts: DataFrame, weight_names: list[str]
) -> DataFrame:
    """Merge per-batch partial counts into one row per sample and position."""
    sums_struct = f"struct(allele, {', '.join(weight_names)})"
    return (
        partial_counts.selectExpr(
            *PIECE_KEYS,
            "pos",
            "ref.allele AS ref_base",
            "inline(concat(array(ref), others))",
        )
        .groupBy(*PIECE_KEYS, "pos", "ref_base", "allele")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in weight_names}))
        .groupBy(*PIECE_KEYS, "pos")
        .agg(
            *aliased_columns(
                ref=f"max(if(allele = ref_base, {sums_struct}, NULL))",
                others=f"sort_array(collect_list(if(allele = ref_base, NULL, {sums_struct})))",
            )
        )
    )
