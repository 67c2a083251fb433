"""Detect and trim adapter read-through, which occurs when a fragment is shorter than the read.

Adapters are inferred from the data rather than from a list of known sequences. Overlapping mates give
the fragment length, and the sequence that commonly follows the fragment in a sample's reads is its adapter.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from varloom.execution import checkpoint, materialize_lookup_table
from varloom.functions import derive, aliased_columns
from varloom.functions.vectorized import fragment_length
from varloom.operators.lone_adapters import (
    AdapterSearchSettings,
    detect_single_end_adapters,
)
from varloom.operators.reads import READ_KEYS, pair_reads, unpair_reads, valid_reads


@dataclass(frozen=True)
class AdapterSearch:
    """Mate overlap and read support thresholds for adapter detection.

    If `from_lone_reads` is set, fall back to single-end detection for files where mate overlaps yield no adapter.
    """

    min_overlap: int = 30
    max_mismatches: int = 5
    adapter_length: int = 12
    min_support: int = 5
    min_percent: int = 20
    from_lone_reads: bool = False
    lone_reads: AdapterSearchSettings = AdapterSearchSettings()


def with_fragment_length(
    reads: DataFrame, settings: AdapterSearch = AdapterSearch()
) -> DataFrame:
    """Return one row per valid read, with `fragment_length` set for pairs with adapter read-through."""
    length = fragment_length(
        "mate_1.bases", "mate_2.bases", settings.min_overlap, settings.max_mismatches
    )
    return unpair_reads(
        pair_reads(valid_reads(reads)).withColumn("fragment_length", length)
    )


def detect_adapters(
    reads_with_length: DataFrame, settings: AdapterSearch = AdapterSearch()
) -> DataFrame:
    """Infer the `adapter` per sample and mate, or null if none is found. Requires a `fragment_length` column."""
    overhang_sql = f"substr(bases, fragment_length + 1, {settings.adapter_length})"
    tail_sql = f"CASE WHEN length({overhang_sql}) = {settings.adapter_length} AND NOT contains({overhang_sql}, 'N') THEN {overhang_sql} END"
    has_min_support = f"support >= {settings.min_support} AND 100 * support >= {settings.min_percent} * tail_count"
    return (
        reads_with_length.groupBy(
            "sample_name", "mate", *aliased_columns(tail=tail_sql)
        )
        .agg(*aliased_columns(reads="count(*)"))
        .transform(derive, reads="if(tail IS NULL, 0, reads)")
        .groupBy("sample_name", "mate")
        .agg(
            *aliased_columns(
                commonest="min_by(tail, struct(-reads, tail))",
                support="max(reads)",
                tail_count="sum(reads)",
            )
        )
        .selectExpr(
            "sample_name",
            "mate",
            f"if({has_min_support}, commonest, NULL) AS adapter",
            "support",
            "tail_count",
        )
    )


def locate_adapters(
    reads: DataFrame,
    settings: AdapterSearch = AdapterSearch(),
    adapters: DataFrame | None = None,
) -> DataFrame:
    """Return one untrimmed row per valid read, with `clean_length`, the number of bases before the adapter.

    Pass `adapters` (`sample_name`, `mate`, `adapter`) to skip adapter detection.
    """
    reads_with_length = with_fragment_length(reads, settings)
    if adapters is None:
        reads_with_length = checkpoint(reads_with_length)
        adapters = detect_adapters(reads_with_length, settings)
        if settings.from_lone_reads:
            prefix_sql = f"left(adapter, {settings.adapter_length}) AS head"
            single_end_adapters = detect_single_end_adapters(
                reads_with_length, settings.lone_reads
            ).selectExpr("sample_name", "mate", prefix_sql)
            adapters = derive(
                adapters.join(single_end_adapters, ["sample_name", "mate"]),
                adapter="coalesce(adapter, head)",
            )
    reads_with_adapter = reads_with_length.join(
        materialize_lookup_table(adapters.select("sample_name", "mate", "adapter")),
        ["sample_name", "mate"],
        "left",
    )
    clean_length = (
        "coalesce(fragment_length, nullif(instr(bases, adapter), 0) - 1, length(bases))"
    )
    return reads_with_adapter.select(
        *READ_KEYS,
        "bases",
        "quals",
        "fragment_length",
        *aliased_columns(clean_length=clean_length),
    )


def trim_adapters(
    reads: DataFrame,
    settings: AdapterSearch = AdapterSearch(),
    adapters: DataFrame | None = None,
) -> DataFrame:
    """Trim the adapter from each valid read; `cut_by` records the method: 'overlap', 'adapter' or 'none'."""
    return locate_adapters(reads, settings, adapters).select(
        *READ_KEYS,
        "fragment_length",
        *aliased_columns(
            cut_by="""CASE WHEN clean_length = length(bases) THEN 'none'
                WHEN fragment_length IS NULL THEN 'adapter' ELSE 'overlap' END""",
            bases="left(bases, clean_length)",
            quals="left(quals, clean_length)",
        ),
    )
