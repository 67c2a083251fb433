"""Detect adapters in single-end reads from overrepresented k-mers with varied preceding bases.

Frequent k-mers are found as heavy hitters and then counted exactly. An adapter prefix is recognizable
because it follows many different fragments, whereas a k-mer inside an adapter or a high-coverage locus
nearly always follows the same base. Genomic repeats are rejected because they are periodic or because
the reads also contain their reverse complement. The prefix is then extended with the most frequent next base.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.execution import checkpoint, materialize_lookup_table
from varloom.functions import derive, aliased_columns
from varloom.functions.sequence import reverse_complement
from varloom.functions.vectorized import overrepresented_kmers

_FILE_KEYS = ["sample_name", "mate"]
_PREFIX_KEYS = [*_FILE_KEYS, "head"]


@dataclass(frozen=True)
class AdapterSearchSettings:
    """Adapter and prefix (`head`) lengths, minimum read support for a prefix, and repeat detection thresholds."""

    head_length: int = 12
    min_length: int = 20
    max_length: int = 60
    min_support: int = 10
    min_percent: int = 3
    max_preceding_percent: int = 70
    max_period: int = 4
    max_other_strand_percent: int = 25


def detect_single_end_adapters(
    reads: DataFrame, settings: AdapterSearchSettings = AdapterSearchSettings()
) -> DataFrame:
    """Return `read_count`, `adapter` (null if none is found) and `support` for each sample and mate.

    `support` is the number of reads containing the adapter prefix. `reads` must be deduplicated and
    upper-case. They are scanned several times and never shuffled, so materialize them first.
    """
    read_counts = checkpoint(
        reads.groupBy(*_FILE_KEYS).agg(*aliased_columns(read_count="count(*)"))
    )
    prefixes = checkpoint(_find_candidate_prefixes(reads, read_counts, settings))
    extended = _extend_prefixes(
        _find_prefix_occurrences(reads, prefixes, settings), settings
    )
    is_periodic = _is_periodic(f"substr(adapter, at, {settings.head_length})", settings)
    has_periodic_kmer = f"exists(sequence(1, {settings.min_length - settings.head_length + 1}), at -> {is_periodic})"
    best_adapters = (
        extended.where(
            f"length(adapter) >= {settings.min_length} AND NOT {has_periodic_kmer}"
        )
        .groupBy(*_FILE_KEYS)
        .agg(
            *aliased_columns(
                adapter="min_by(adapter, struct(-support, adapter))",
                support="max(support)",
            )
        )
    )
    return read_counts.join(best_adapters, _FILE_KEYS, "left").fillna(0, ["support"])


def _is_periodic(word: str, settings: AdapterSearchSettings) -> str:
    periods = range(1, settings.max_period + 1)
    return f"({' OR '.join(f'startswith({word}, substr({word}, {period + 1}))' for period in periods)})"


def _heavy_hitters(
    reads: DataFrame, read_counts: DataFrame, settings: AdapterSearchSettings
) -> DataFrame:
    """Return a bounded superset of each file's frequent, non-periodic k-mers (Misra and Gries 1982).

    Each batch reports only a k-mer's count in excess of half the frequency threshold, so the excess
    counts of a frequent k-mer sum to at least the other half.
    """
    kmer_length = settings.head_length
    half_threshold = settings.min_percent / 200

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            overrepresented_kmers(batch, _FILE_KEYS, kmer_length, half_threshold)
            for batch in batches
        )

    sorted_reads = reads.select(*_FILE_KEYS, "bases").sortWithinPartitions(*_FILE_KEYS)
    excess_counts = sorted_reads.mapInArrow(
        summarize_batches, "sample_name string, mate int, word string, excess bigint"
    )
    excess_totals = (
        excess_counts.groupBy(*_FILE_KEYS, "word")
        .agg(*aliased_columns(excess="sum(excess)"))
        .join(read_counts, _FILE_KEYS)
    )
    return excess_totals.where(
        f"excess >= floor({half_threshold} * read_count) AND NOT {_is_periodic('word', settings)}"
    )


def _find_prefix_occurrences(
    reads: DataFrame, prefixes: DataFrame, settings: AdapterSearchSettings
) -> DataFrame:
    """Return one row per position (`at`) where a read's sequence (`letters`) matches one of its file's prefixes."""
    kmers = derive(
        reads.where(f"length(bases) >= {settings.head_length}").selectExpr(
            *_FILE_KEYS, "binary(bases) AS letters"
        ),
        at=f"explode(sequence(1, length(letters) - {settings.head_length - 1}))",
        head=f"string(substr(letters, at, {settings.head_length}))",
    )
    return kmers.join(materialize_lookup_table(prefixes), _PREFIX_KEYS)


def _find_candidate_prefixes(
    reads: DataFrame, read_counts: DataFrame, settings: AdapterSearchSettings
) -> DataFrame:
    """Return the frequent k-mers that qualify as adapter prefixes, with their `support` and `occurrences`."""
    both_strands = f"explode(array(word, {reverse_complement('word')})) AS head"
    candidates = (
        _heavy_hitters(reads, read_counts, settings)
        .selectExpr(*_FILE_KEYS, "read_count", both_strands)
        .distinct()
    )
    preceding_base_counts = ", ".join(
        f"count_if(at > 1 AND string(substr(letters, at - 1, 1)) = '{base}')"
        for base in "ACGTN"
    )
    counts = aliased_columns(
        support="count_if(instr(string(letters), head) = at)",
        occurrences="count(*)",
        preceded="count_if(at > 1)",
        commonest=f"greatest({preceding_base_counts})",
    )
    canonical_kmer_window = f"PARTITION BY {', '.join(_FILE_KEYS)}, least(head, {reverse_complement('head')})"
    return (
        _find_prefix_occurrences(reads, candidates, settings)
        .groupBy(*_PREFIX_KEYS, "read_count")
        .agg(*counts)
        .transform(
            derive,
            other_strand=f"sum(support) OVER ({canonical_kmer_window}) - support",
        )
        .where(
            f"support >= {settings.min_support} AND 100 * support >= {settings.min_percent} * read_count"
        )
        .where(
            f"preceded >= {settings.min_support} AND 100 * commonest <= {settings.max_preceding_percent} * preceded"
        )
        .where(f"100 * other_strand <= {settings.max_other_strand_percent} * support")
        .select(*_PREFIX_KEYS, "support", "occurrences")
    )


def _extend_prefixes(
    occurrences: DataFrame, settings: AdapterSearchSettings
) -> DataFrame:
    """Greedily extend each prefix into an `adapter` by appending the most frequent next base.

    Extensions of every length are counted at once, and those seen in under 1% of the prefix's
    occurrences are dropped. Beyond the minimum length, extension stops where the reads have no consensus.
    """
    group_keys = [*_PREFIX_KEYS, "support", "occurrences"]
    sequence_counts = occurrences.groupBy(
        *group_keys,
        *aliased_columns(onward=f"string(substr(letters, at, {settings.max_length}))"),
    ).count()
    prefixes = derive(
        sequence_counts.where("onward != head"),
        size=f"explode(sequence({settings.head_length}, length(onward) - 1))",
        so_far="left(onward, size)",
        base="substr(onward, size + 1, 1)",
    )
    base_counts = ", ".join(f"sum(if(base = '{base}', count, 0))" for base in "ACGTN")
    next_bases = derive(
        prefixes.groupBy(*group_keys, "so_far").agg(
            *aliased_columns(votes=f"array({base_counts})", reads="sum(count)")
        ),
        base="substr('ACGT', int(array_position(votes, array_max(votes))), 1)",
    )
    can_extend = f"length(so_far) < {settings.min_length} OR reads > 2 AND 3 * array_max(votes) >= 2 * reads"
    adapter_sql = f"""aggregate(sequence({settings.head_length + 1}, {settings.max_length}), head,
        (so_far, size) -> concat(so_far, coalesce(next[so_far], '')))"""
    return (
        next_bases.where(f"100 * reads >= occurrences AND ({can_extend})")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                next="map_from_entries(collect_list(struct(so_far, base)))"
            )
        )
        .transform(derive, adapter=adapter_sql)
    )
