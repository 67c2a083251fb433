"""Quality trimming operators and the two read-cleaning pipelines built on them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from varloom.functions import derive
from varloom.functions.quality import count_below, leading_below, trailing_below
from varloom.functions.sequence import count_chars
from varloom.functions.vectorized import quality_windows
from varloom.operators.adapters import AdapterSearch, locate_adapters
from varloom.operators.reads import PAIR, READ_KEYS, deduplicate_reads

PASSES_TRIMMING = "(status IN ('paired', 'unpaired'))"


@dataclass(frozen=True)
class TailTrimSettings:
    """Settings for trimming adapters and low-quality tails, then dropping low-quality, ambiguous and short reads.

    A `max_length` of 0 means no limit.
    """

    window: int = 4
    window_quality: int = 20
    qualified_quality: int = 15
    max_unqualified_percent: int = 40
    max_n: int = 5
    min_length: int = 15
    max_length: int = 0
    adapters: AdapterSearch = AdapterSearch()


@dataclass(frozen=True)
class WindowTrimSettings:
    """Settings for trimming low-quality ends, truncating at the first low-quality window, then dropping short reads."""

    leading: int = 3
    trailing: int = 3
    window: int = 4
    window_quality: int = 15
    min_length: int = 36


def _slice_reads(
    reads: DataFrame, length_expr: str, offset_expr: str = "0"
) -> DataFrame:
    """Keep `length_expr` bases and their qualities after skipping the first `offset_expr`."""
    slice_exprs = {
        name: f"substr({name}, skip + 1, kept)" for name in ("bases", "quals")
    }
    return derive(reads, skip=offset_expr, kept=length_expr, **slice_exprs).drop(
        "skip", "kept"
    )


def trim_ends(reads: DataFrame, leading: int = 3, trailing: int = 3) -> DataFrame:
    """Trim leading and trailing bases below the respective quality thresholds."""
    return _slice_reads(
        reads,
        f"length(quals) - skip - {trailing_below('quals', trailing)}",
        leading_below("quals", leading),
    )


def trim_sliding_window(
    reads: DataFrame, window_size: int = 4, min_quality: int = 15
) -> DataFrame:
    """Keep the windows before the first with mean quality below `min_quality`, then trim trailing low-quality bases."""
    length_expr = f"""CASE
        WHEN length(quals) < {window_size} OR windows.first_poor = {window_size} THEN 0
        ELSE coalesce(windows.first_poor - 1, length(quals)) END"""
    trimmed = _slice_reads(
        reads.withColumn("windows", quality_windows("quals", window_size, min_quality)),
        length_expr,
    ).drop("windows")
    return _slice_reads(
        trimmed, f"length(quals) - {trailing_below('quals', min_quality)}"
    )


def trim_tail(
    reads: DataFrame, window_size: int = 4, min_quality: int = 20
) -> DataFrame:
    """Truncate each read after the last window whose mean quality is at least `min_quality`."""
    reads_with_windows = reads.withColumn(
        "windows", quality_windows("quals", window_size, min_quality)
    )
    return _slice_reads(reads_with_windows, "coalesce(windows.last_good, 0)").drop(
        "windows"
    )


def with_drop_reason(reads: DataFrame, **conditions: str) -> DataFrame:
    """Add `drop_reason`: the name of the first SQL condition that holds, or null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return derive(reads, drop_reason=f"CASE {when_clauses} END")


def with_pair_status(reads: DataFrame) -> DataFrame:
    """Replace `drop_reason` with `status`. A passing read is 'paired' if its mate also passes, otherwise 'unpaired'."""
    passing_count = expr("count_if(drop_reason IS NULL)").over(
        Window.partitionBy(*PAIR)
    )
    status = "coalesce(drop_reason, if(survivors = 2, 'paired', 'unpaired'))"
    return derive(reads.withColumn("survivors", passing_count), status=status).drop(
        "survivors", "drop_reason"
    )


def _with_raw_columns(reads: DataFrame) -> DataFrame:
    return derive(reads, raw_bases="bases", raw_quals="quals")


def _finalize_trimmed_reads(flagged_reads: DataFrame) -> DataFrame:
    return with_pair_status(flagged_reads).select(
        *READ_KEYS, "status", "bases", "quals", "raw_bases", "raw_quals"
    )


def clean_by_tail(
    reads: DataFrame, settings: TailTrimSettings = TailTrimSettings()
) -> DataFrame:
    """Return the valid reads, deduplicated and trimmed, with `status` and the untrimmed `raw_bases` and `raw_quals`."""
    reads_with_adapter_info = _with_raw_columns(
        locate_adapters(reads, settings.adapters)
    )
    trimmed = _slice_reads(
        trim_tail(reads_with_adapter_info, settings.window, settings.window_quality),
        "clean_length",
    )
    low_quality_count = count_below("quals", settings.qualified_quality)
    flagged_reads = with_drop_reason(
        trimmed,
        low_quality=f"100L * {low_quality_count} > {settings.max_unqualified_percent}L * length(quals)",
        too_many_n=f"{count_chars('bases', 'N')} > {settings.max_n}",
        too_short=f"length(bases) < {settings.min_length}",
        too_long=f"length(bases) > nullif({settings.max_length}, 0)",
    )
    return _finalize_trimmed_reads(flagged_reads)


def trim_and_flag_by_window(
    reads: DataFrame, settings: WindowTrimSettings = WindowTrimSettings()
) -> DataFrame:
    """Apply end and sliding-window trimming and add `drop_reason`. This is stateless, so it supports streaming."""
    end_trimmed = trim_ends(reads, settings.leading, settings.trailing)
    trimmed = trim_sliding_window(end_trimmed, settings.window, settings.window_quality)
    return with_drop_reason(trimmed, too_short=f"length(bases) < {settings.min_length}")


def clean_by_window(
    reads: DataFrame, settings: WindowTrimSettings = WindowTrimSettings()
) -> DataFrame:
    """Like `clean_by_tail`, but with sliding-window trimming and no adapter removal."""
    return _finalize_trimmed_reads(
        trim_and_flag_by_window(_with_raw_columns(deduplicate_reads(reads)), settings)
    )
