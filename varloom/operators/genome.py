"""Tiled reference genome: contig order and lengths, bulk sequence lookup and checksums."""

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from varloom.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    repartition_for_compute,
    join_groups,
    total_bytes,
)
from varloom.functions import derive, aliased_columns
from varloom.functions.text import concat_in_order, matches
from varloom.operators.intervals import SPAN, Span, overlap_join, overlap_size

TILE_SPAN: Span = ("tile_start", "tile_end")
PAGE_SIZE = 2048

_OVERHANG_STEP = 512


class Genome:
    """A reference genome as tiles (`tile_id`, `chrom`, `start_pos`, `bases`) of any width, with cached metadata."""

    def __init__(self, tiles: DataFrame):
        self.tiles = tiles

    @cached_property
    def _measured_contigs(self) -> tuple[DataFrame, dict]:
        contigs = self.tiles.groupBy("chrom").agg(
            *aliased_columns(
                first_tile="min(tile_id)", contig_length="sum(length(bases))"
            )
        )
        return checkpoint_with_metrics(
            contigs, size=total_bytes(contigs), bases="coalesce(sum(contig_length), 0)"
        )

    @property
    def contigs(self) -> DataFrame:
        """One row per contig with `chrom`, `contig_length` and the sort key `first_tile`."""
        return self._measured_contigs[0]

    @cached_property
    def length(self) -> int:
        """Total length of all contigs. Recomputed because checkpoint metrics may double-count retried tasks."""
        return self.contigs.selectExpr("coalesce(sum(contig_length), 0)").first()[0]

    def with_contig(self, df: DataFrame) -> DataFrame:
        """Add `first_tile` and `contig_length`; both are null for contigs missing from the genome."""
        contigs, metrics = self._measured_contigs
        return df.join(broadcast_if_small(contigs, metrics["size"]), "chrom", "left")

    def tile_spans(self) -> DataFrame:
        """Return the tiles for range joins, with columns renamed to avoid collisions. Broadcast them if small."""
        spans = self.tiles.selectExpr(
            "chrom",
            "start_pos AS tile_start",
            "start_pos + length(bases) AS tile_end",
            "bases AS tile_bases",
        )
        # Double the size estimate because a tile that crosses a bin boundary is joined in both bins.
        return broadcast_if_small(spans, 2 * self._measured_contigs[1]["bases"])

    def fetch(
        self, regions: DataFrame, span: Span = SPAN, name: str = "bases"
    ) -> DataFrame:
        """Add the reference bases for each distinct row's span, clipped to the available sequence.

        This groups by all input columns, so run the lookup on narrow rows and join the result back to wide ones.
        """
        segment_sql = f"substr(tile_bases, greatest({span[0]} - tile_start, 0) + 1, {overlap_size(span, TILE_SPAN)})"
        return (
            overlap_join(regions, self.tile_spans(), span, TILE_SPAN, how="left")
            .selectExpr(
                *regions.columns,
                "tile_start",
                f"CASE WHEN tile_bases IS NOT NULL THEN {segment_sql} END AS piece",
            )
            .groupBy(*regions.columns)
            .agg(*aliased_columns(**{name: concat_in_order("tile_start", "piece")}))
        )

    def fetch_windows(
        self, df: DataFrame, span: Span, row_key: str, name: str = "window"
    ) -> DataFrame:
        """Add upper-case reference bases for a large number of short spans, padding with N before the contig start.

        Bases are fetched once per referenced page, and the input rows are not regrouped. Skewed pages are
        salted by `row_key`. `df` is scanned twice, so materialize it first if it is expensive to compute.
        """
        start, end = (f"({bound})" for bound in span)
        overhang = f"{_OVERHANG_STEP} * (({end} - {start}) div {_OVERHANG_STEP} + 1)"
        paged = derive(df, page_start=page_start(span), page_overhang=overhang)
        page_keys = ["chrom", "page_start", "page_overhang"]
        page_counts = paged.groupBy(*page_keys).agg(
            *aliased_columns(group_size="count(*)")
        )
        pages = self.fetch(
            page_counts,
            ("page_start", f"page_start + {PAGE_SIZE} + page_overhang"),
            "page_bases",
        )
        joined = join_groups(
            paged,
            derive(pages, page_bases="binary(upper(page_bases))"),
            page_keys,
            row_key,
        )
        return joined.select(
            *df.columns,
            *aliased_columns(
                **{name: slice_bases_sql("page_bases", "page_start", span)}
            ),
        )

    def pages(self) -> DataFrame:
        """Return upper-case `page_bases` spanning two pages from each `page_start`; `is_clean` flags ACGT-only rows."""
        tiles = derive(self.tiles.where("bases != ''"), bases="binary(upper(bases))")
        page_indices = f"sequence(greatest(start_pos div {PAGE_SIZE} - 1, 0), (start_pos + length(bases) - 1) div {PAGE_SIZE})"
        segments = derive(
            tiles,
            page_start=f"explode(transform({page_indices}, number -> number * {PAGE_SIZE}))",
            first="greatest(start_pos, page_start)",
            piece=f"string(substr(bases, first - start_pos + 1, page_start + {2 * PAGE_SIZE} - first))",
        ).select("chrom", "page_start", "first", "piece")
        pages = repartition_for_compute(segments, "chrom", "page_start").groupBy(
            "chrom", "page_start"
        )
        pages = pages.agg(*aliased_columns(bases=concat_in_order("first", "piece")))
        return derive(
            pages, page_bases="binary(bases)", is_clean=matches("bases", "[ACGT]*")
        ).drop("bases")


def page_start(span: Span) -> str:
    """Build SQL for the start offset of the page in which a span begins."""
    return f"{PAGE_SIZE} * (greatest({span[0]}, 0) div {PAGE_SIZE})"


def slice_bases_sql(bases: str, bases_offset: str, span: Span) -> str:
    """Build SQL to extract a span from `bases`, which start at `bases_offset`. Negative offsets are padded with N."""
    start, end = (f"({bound})" for bound in span)
    clipped_bases = f"substr({bases}, greatest({start}, 0) - {bases_offset} + 1, {end} - greatest({start}, 0))"
    return f"concat(repeat('N', int(least({end}, 0) - least({start}, 0))), string({clipped_bases}))"


def contig_order() -> list[Column]:
    """Return sort keys for `Genome.with_contig` output: reference contigs, then unknown contigs by name, then nulls."""
    return [asc_nulls_last("first_tile"), asc_nulls_last("chrom")]


def fetch_regions(regions: DataFrame, genome: Genome) -> DataFrame:
    """Add `bases` (clipped at the contig end, null for unknown contigs) and an `is_complete` flag."""
    clipped_span = ("start_pos", "least(end_pos, coalesce(contig_length, 0))")
    return genome.fetch(genome.with_contig(regions), clipped_span).select(
        *regions.columns,
        *aliased_columns(
            bases="CASE WHEN contig_length IS NOT NULL THEN bases END",
            is_complete="length(bases) = end_pos - start_pos",
        ),
    )


def retile(
    segments: DataFrame, width: int, keys: tuple[str, ...] = ("chrom",)
) -> DataFrame:
    """Regroup consecutive segments (`start_pos`, `bases`) into tiles that start at multiples of `width`."""
    last_tile = f"(start_pos + length(bases) - 1) div {width}"
    part_start = f"greatest(start_pos, tile * {width})"
    part_sql = f"substr(bases, {part_start} - start_pos + 1, (tile + 1) * {width} - {part_start})"
    return (
        segments.where("bases != ''")
        .transform(
            derive,
            bases="cast(bases AS binary)",
            tile=f"explode(sequence(start_pos div {width}, {last_tile}))",
        )
        .selectExpr(*keys, "tile", "start_pos", f"cast({part_sql} AS string) AS part")
        .groupBy(*keys, "tile")
        .agg(*aliased_columns(bases=concat_in_order("start_pos", "part")))
        .selectExpr(*keys, f"tile * {width} AS start_pos", "bases")
    )


def sequence_dictionary(genome: Genome) -> DataFrame:
    """Return the contigs with `md5_hex`, the checksum of their upper-cased bases.

    Partial MD5 digests cannot be merged, so each contig is hashed sequentially, one tile at a time.
    """
    tiles = genome.tiles.repartition("chrom").sortWithinPartitions("chrom", "start_pos")
    checksums = tiles.selectExpr(
        "chrom", "cast(upper(bases) AS binary) AS bases"
    ).mapInArrow(_compute_checksums, "chrom string, md5_hex string")
    return genome.with_contig(checksums)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_md5(tiles) -> str:
        digest = hashlib.md5(usedforsecurity=False)
        for tile in tiles:
            digest.update(tile["bases"])
        return digest.hexdigest()

    rows = (row for batch in batches for row in batch.to_pylist())
    contigs = (
        {"chrom": chrom, "md5_hex": compute_md5(tiles)}
        for chrom, tiles in groupby(rows, itemgetter("chrom"))
    )
    while output_rows := list(islice(contigs, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows)
