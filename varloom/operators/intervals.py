"""Range joins and merging of genomic intervals.

A genome has few contigs, so partitioning by contig alone limits parallelism. These operators are
keyed by fixed-width bins along each contig instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from varloom.functions import derive, aliased_columns

# Upper limit of SAM and VCF positions. The last bin is open-ended, so a span with an out-of-range end
# is still handled exactly without unbounded fan-out.
_LAST_BINNED_OFFSET = 2**31

# (contig, start, end)
Region = tuple[str, int, int]

# The SQL expressions for a row's 0-based start and its end.
Span = tuple[str, str]
SPAN: Span = ("start_pos", "end_pos")
POSITION: Span = ("pos - 1", "pos")
TARGET: Span = ("target_start", "target_end")


def bin_index(offset: str, width: int) -> str:
    """Build SQL for the bin index of a 0-based offset."""
    return f"least(greatest({offset}, 0) div {width}, {_LAST_BINNED_OFFSET // width})"


def overlap_size(left: Span, right: Span) -> str:
    """Build SQL for the overlap length of two spans; zero or negative if they do not overlap."""
    return f"(least({left[1]}, {right[1]}) - greatest({left[0]}, {right[0]}))"


def with_bins(
    df: DataFrame, width: int, span: Span = SPAN, name: str = "bin"
) -> DataFrame:
    """Explode each row into one row per bin that its span overlaps."""
    start, end = span
    first_bin = bin_index(start, width)
    last_bin = bin_index(f"greatest({end} - 1, {start})", width)
    is_single_position = start == f"{end} - 1"
    return df.withColumn(
        name,
        expr(
            first_bin
            if is_single_position
            else f"explode(sequence({first_bin}, {last_bin}))"
        ),
    )


def as_targets(intervals: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename interval bounds to the `TARGET` columns, for joining to rows that have their own span."""
    return intervals.selectExpr(
        *extra_columns, "chrom", "start_pos AS target_start", "end_pos AS target_end"
    )


def split_at_bin_boundaries(df: DataFrame, width: int) -> DataFrame:
    """Split each interval (`start_pos` to `end_pos`) into one segment per `bin`."""
    return derive(
        with_bins(df, width),
        start_pos=f"if(bin = {bin_index('start_pos', width)}, start_pos, bin * {width})",
        end_pos=f"if(bin = {bin_index('end_pos - 1', width)}, end_pos, (bin + 1) * {width})",
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: Span,
    right_span: Span,
    on: Sequence[str] = ("chrom",),
    width: int = 2048,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal join keys (`on`) and overlapping spans. Non-key column names must differ.

    To avoid duplicates, a pair is kept only in the bin where its overlap begins. A "left" join
    also emits a null-padded row for each bin of a left row in which no overlap begins.
    """
    right_key_names = {key: f"_right_{key}" for key in [*on, "_bin"]}
    conditions = [
        *(f"{key} = {right_key}" for key, right_key in right_key_names.items()),
        f"{overlap_size(left_span, right_span)} > 0",
        f"_bin = {bin_index(f'greatest({left_span[0]}, {right_span[0]})', width)}",
    ]
    right_binned = with_bins(right, width, right_span, "_bin").withColumnsRenamed(
        right_key_names
    )
    joined = with_bins(left, width, left_span, "_bin").join(
        right_binned, expr(" AND ".join(conditions)), how
    )
    return joined.drop("_bin", *right_key_names.values())


def merge_within_bins(
    intervals: DataFrame, width: int, keys: Sequence[str] = ("chrom",)
) -> DataFrame:
    """Merge intervals into disjoint segments, each contained in a single `bin`.

    `members` counts the intervals that start in the segment.
    """
    segments = (
        split_at_bin_boundaries(
            intervals.selectExpr(
                *keys, "start_pos", "end_pos", "start_pos AS first_start"
            ),
            width,
        )
        .groupBy(*keys, "bin", "start_pos")
        .agg(
            *aliased_columns(
                end_pos="max(end_pos)", members="count_if(start_pos = first_start)"
            )
        )
    )
    return _merge_neighbours(segments, [*keys, "bin"])


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str] = ("chrom",), width: int = 65536
) -> DataFrame:
    """Transitively merge overlapping or adjacent intervals; `members` counts the intervals merged into each row.

    Only segments at a bin boundary, at most two per bin, are compared across bins.
    """
    is_at_boundary = f"start_pos <= bin * {width} OR end_pos >= (bin + 1) * {width}"
    segments = derive(
        merge_within_bins(intervals, width, keys), bin=f"if({is_at_boundary}, -1, bin)"
    )
    return _merge_neighbours(segments, [*keys, "bin"]).drop("bin")


def _merge_neighbours(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_pos")
    return (
        segments.withColumn(
            "reach",
            F.max("end_pos").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("island", expr("count_if(start_pos > reach)").over(window))
        .groupBy(*keys, "island")
        .agg(
            *aliased_columns(
                start_pos="min(start_pos)",
                end_pos="max(end_pos)",
                members="sum(members)",
            )
        )
        .drop("island")
    )


def filter_positions_in_intervals(
    df: DataFrame, intervals: DataFrame, width: int = 4096
) -> DataFrame:
    """Keep the rows whose `pos` lies in at least one of the intervals."""
    targets = as_targets(merge_within_bins(intervals, width))
    return overlap_join(df, targets, POSITION, TARGET, width=width).select(*df.columns)


def restrict_to_intervals(
    df: DataFrame, intervals: DataFrame, span: Span = POSITION, width: int = 4096
) -> DataFrame:
    """Keep the distinct rows whose span overlaps the intervals; `overlap_bases` counts the overlapping positions."""
    targets = as_targets(merge_within_bins(intervals, width))
    return (
        overlap_join(df, targets, span, TARGET, width=width)
        .groupBy(*df.columns)
        .agg(*aliased_columns(overlap_bases=f"sum({overlap_size(span, TARGET)})"))
    )


def with_merged_span(
    intervals: DataFrame, keys: Sequence[str] = ("chrom",)
) -> DataFrame:
    """Add `merged_start` and `merged_end`, the bounds of the merged interval that contains each input interval."""
    merged = merge_intervals(intervals, keys).selectExpr(
        *keys, "start_pos AS merged_start", "end_pos AS merged_end"
    )
    first_base = ("start_pos", "start_pos + 1")
    joined = overlap_join(
        intervals, merged, first_base, ("merged_start", "merged_end"), keys, width=16384
    )
    return joined.select(*intervals.columns, "merged_start", "merged_end")
