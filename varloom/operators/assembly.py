"""Variant calling by local reassembly, for clustered variants and long indels that align poorly.

Spark splits the active regions into windows, counts read k-mers, extracts and combines variant
events, scores reads against haplotypes and sums the likelihoods. Only the traversal of each window's
pruned graph runs in plain Python.

Breakpoints too far apart for a contiguous window get a spliced window, which concatenates the flanks
of the two breakpoints at the `seam` offset. A deletion or tandem duplication of any size then appears
as a short gap across that splice point. `varloom.operators.breakpoints` validates the junctions
and recovers unmapped reads from inside long insertions.

Unlike the pileup caller, this module genotypes each event separately against all other alleles at its locus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from varloom.execution import (
    ROWS_PER_SLICE,
    checkpoint,
    checkpoint_with_metrics,
    repartition_for_compute,
    run_in_parallel,
    join_groups,
    materialize_lookup_table,
    union_all,
)
from varloom.functions import derive, aliased_columns, only_if
from varloom.functions.alleles import is_symbolic
from varloom.functions.genotypes import genotype_quality
from varloom.functions.haplotype_fits import haplotype_fits
from varloom.functions.haplotypes import find_detours
from varloom.functions.tally import rebatch_by_group
from varloom.functions.text import join_array, matches
from varloom.functions.vectorized import mask_poor_bases
from varloom.functions.window_words import supported_words
from varloom.operators.breakpoints import Breakpoints
from varloom.operators.calling import find_active_regions, call_genotypes, rounded_pl
from varloom.operators.haplotypes import candidate_haplotypes, spell_events
from varloom.operators.intervals import POSITION, SPAN, overlap_join
from varloom.operators.normalization import VARIANT_KEYS, left_align
from varloom.operators.pileup import Pileup

NO_CHANGE = "'='"

_CONTIG_KEYS = ["sample_name", "chrom"]
# `leap` is the distance between a spliced window's breakpoints: negative if backward, 0 for a contiguous window.
_WINDOW_KEYS = ["own_start", "leap", *_CONTIG_KEYS]
_CALL_COLUMNS = [
    "event_id",
    "pos",
    "ref_allele",
    "alt_allele",
    "resumes",
    "is_duplication",
]
_KMER_SCHEMA = """own_start bigint, leap bigint, sample_name string, chrom string, word_size int,
    words array<struct<word string, support bigint>>"""
_READ_SCORE_SCHEMA = """read_id bigint, own_start bigint, leap bigint, sample_name string, chrom string, copies bigint, locus int,
    fits array<struct<score int, first bigint, last bigint>>"""
_READ_ID_SQL = "xxhash64(offset, clipped_left, bases) AS read_id"
_IS_REF_READ_SQL = "lead < 0 AND shows_ref AND (resumes < pos) IS NOT TRUE"

_ALIGNMENT_BAND = 8
_READS_PER_SLICE = 2048
# Minimum alignment score, on at least one haplotype, for a read to be assigned to a locus.
_MIN_SCORE = 25
# Indels above this length are long. A read spans the first breakpoint if it has `_FLANK` bases on each side.
_LONG_VARIANT_LENGTH = 15
_FLANK = 8
# A mismatch has a five-point penalty and is treated as a Q30 sequencing error.
_PHRED_PER_POINT = 6
_MAX_READ_PHRED = 45


@dataclass(frozen=True)
class AssemblySettings:
    """K-mer sizes, window size, haplotype limit per locus, and k-mer quality and support thresholds.

    Deletions of up to `near_distance` bases are assembled in a contiguous window that spans both breakpoints.
    """

    word_sizes: tuple[int, ...] = (10, 25)
    window: int = 300
    padding: int = 100
    near_distance: int = 2000
    max_haplotypes: int = 128
    min_quality: int = 10
    min_support: int = 2
    min_support_percent: int = 2


class Reassembly:
    """Variant `calls` and per-read allele assignments from local reassembly of a pileup, at any ploidy.

    Pass the materialized output of `call_genotypes` as `pileup_calls` to avoid recomputing it.
    """

    def __init__(
        self,
        pileup: Pileup,
        settings: AssemblySettings = AssemblySettings(),
        pileup_calls: DataFrame | None = None,
        ploidy: int = 2,
    ):
        self.genome = pileup.genome
        self._names, reads, loci = _assemble(pileup, settings, pileup_calls, ploidy)
        self._leads = checkpoint(_compute_read_support(_score_reads(reads, loci), loci))
        calls = _normalize_calls(
            checkpoint(
                _resolve_junction_alleles(
                    checkpoint(_genotype_events(self._leads, ploidy)), pileup
                )
            ),
            pileup,
        )
        core_intervals = pileup.pieces.select("chrom", "piece_start", "piece_end")
        self._calls = overlap_join(
            calls, core_intervals, POSITION, ("piece_start", "piece_end")
        ).select(*calls.columns)

    @property
    def calls(self) -> DataFrame:
        """One biallelic call per sample and variant it carries in the core intervals, with the locus's `haplotype_count`."""
        return self._calls.drop("event_id")

    def observations_at(self, sites: DataFrame) -> DataFrame:
        """Return the reads supporting ALT or REF, with their `allele`, for the calls at `sites` (`chrom`, `pos`).

        Alleles are assigned by haplotype alignment, so clipped bases and unmapped mates also contribute.
        """
        calls = self._calls.join(sites.hint("merge"), ["chrom", "pos"], "left_semi")
        calls = calls.select(
            *_CONTIG_KEYS,
            "event_id",
            "pos",
            *aliased_columns(change=encode_allele_sql("ref_allele", "alt_allele")),
        )
        read_keys = [*_WINDOW_KEYS, "read_id"]
        observations = (
            self._leads.where(f"lead > 0 OR {_IS_REF_READ_SQL}")
            .select(*read_keys, "event_id", "lead", "copies")
            .join(materialize_lookup_table(calls), [*_CONTIG_KEYS, "event_id"])
            .select(
                *read_keys,
                "pos",
                *aliased_columns(
                    allele=f"if(lead > 0, change, {NO_CHANGE})", group_size="copies"
                ),
            )
        )
        return join_groups(self._names, observations, read_keys, "read_name").select(
            *_CONTIG_KEYS, "pos", "read_name", "allele"
        )


def encode_allele_sql(ref: str, alt: str) -> str:
    """Return SQL that encodes an alternate allele in the format used by `Reassembly.observations_at`."""
    return f"concat({ref}, '>', {alt})"


def call_assembled_haplotypes(
    pileup: Pileup, settings: AssemblySettings = AssemblySettings(), ploidy: int = 2
) -> DataFrame:
    """Run a `Reassembly` and return its variant calls."""
    return Reassembly(pileup, settings, ploidy=ploidy).calls


def _assemble(
    pileup: Pileup,
    settings: AssemblySettings,
    pileup_calls: DataFrame | None,
    ploidy: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assemble each window and return the read names per `read_id`, deduplicated reads, and loci with haplotypes."""
    breakpoints = Breakpoints(pileup)
    calls, junctions, unmapped_mates = run_in_parallel(
        pileup.reads.sparkSession,
        lambda: pileup_calls or checkpoint(call_genotypes(pileup, ploidy)),
        lambda: checkpoint(
            breakpoints.junctions().select(
                *_CONTIG_KEYS, "jump_start", "leap", "verdict"
            )
        ),
        lambda: checkpoint(breakpoints.unmapped_mates()),
    )
    calls = calls.select(*_CONTIG_KEYS, "pos", "ref_allele", "alt_alleles", "called")
    reads = union_all(breakpoints.reads, unmapped_mates)
    is_near = col("leap").between(-settings.padding, settings.near_distance)
    near_junctions = junctions.where(is_near).where("verdict != 'copied'")
    far_junctions = junctions.where(~is_near).where("verdict = 'confirmed'")
    junction_ends = union_all(near_junctions, far_junctions).selectExpr(
        *_CONTIG_KEYS, "explode(array(jump_start, jump_start + leap)) AS pos"
    )
    contiguous_windows = _build_windows(
        union_all(calls, breakpoints.clip_points, junction_ends),
        near_junctions,
        pileup,
        settings,
    )
    windows = checkpoint(
        union_all(
            contiguous_windows, _build_spliced_windows(far_junctions, pileup, settings)
        )
    )
    segments = materialize_lookup_table(_get_window_segments(windows))
    assigned_reads = (
        overlap_join(
            reads, segments, ("pos - 1", "read_end"), SPAN, _CONTIG_KEYS, width=512
        )
        .where(
            "leap = 0 OR breakpoint BETWEEN pos - clipped_left AND read_end + clipped_right - 1"
        )
        .withColumn("bases", mask_poor_bases("bases", "quals", settings.min_quality))
        .transform(derive, offset="pos - 1 - origin")
    )
    distinct_reads = assigned_reads.groupBy(
        *_WINDOW_KEYS, "clipped_left", "bases", "offset"
    ).agg(*aliased_columns(copies="count(*)"))
    window_reads = checkpoint(
        repartition_for_compute(distinct_reads, *_WINDOW_KEYS, "bases")
    )
    window_columns = [
        *_WINDOW_KEYS,
        "own_end",
        "start_pos",
        "seam",
        "skipped",
        "window",
    ]
    graphs = repartition_for_compute(windows, *_WINDOW_KEYS).join(
        _find_supported_kmers(window_reads, windows, settings), _WINDOW_KEYS
    )
    alt_paths = graphs.select(
        *window_columns,
        inline(find_detours("window", "words", settings.max_haplotypes)),
    )
    alt_sequences = (
        repartition_for_compute(
            union_all(
                alt_paths,
                _build_pileup_hints(calls, segments).join(
                    windows.select(*window_columns), _WINDOW_KEYS
                ),
            ),
            *_WINDOW_KEYS,
        )
        .groupBy(
            *window_columns,
            *aliased_columns(
                changed="overlay(window, path, leaves + 1, rejoins - leaves)"
            ),
        )
        .agg(*aliased_columns(support="max(support)"))
    )
    events = _merge_duplication_events(spell_events(alt_sequences))
    loci = checkpoint(
        candidate_haplotypes(events, window_columns, settings.max_haplotypes).drop(
            "window"
        )
    )
    return (
        assigned_reads.selectExpr(*_WINDOW_KEYS, "read_name", _READ_ID_SQL),
        window_reads,
        loci,
    )


def _build_windows(
    active_sites: DataFrame,
    junctions: DataFrame,
    pileup: Pileup,
    settings: AssemblySettings,
) -> DataFrame:
    """Split each active region evenly into padded windows and fetch their reference bases.

    Each window reports events from `own_start` to `own_end`. A window containing a junction's first
    breakpoint is extended past the second, so that both are in the same graph.
    """
    windows = derive(
        find_active_regions(
            active_sites, pileup.genome, padding=settings.padding
        ).where("start_pos < end_pos"),
        size="end_pos - start_pos",
        parts=f"ceil(size / {settings.window})",
        part="explode(sequence(1, parts))",
        own_start="start_pos + size * (part - 1) div parts",
        own_end="start_pos + size * part div parts",
        start_pos=f"greatest(own_start - {settings.padding}, start_pos)",
        end_pos=f"least(own_end + {settings.padding}, end_pos)",
        leap="0L",
    ).select(*_WINDOW_KEYS, "own_end", *SPAN)
    junction_spans = derive(
        junctions, pos="jump_start + least(leap, 0)", jump_end="pos + abs(leap)"
    ).drop("jump_start", "leap")
    windows = (
        overlap_join(
            windows,
            materialize_lookup_table(junction_spans),
            SPAN,
            POSITION,
            _CONTIG_KEYS,
            how="left",
        )
        .groupBy(*_WINDOW_KEYS, "own_end", "start_pos")
        .agg(
            *aliased_columns(
                end_pos=f"max(greatest(end_pos, jump_end + {settings.padding}))"
            )
        )
    )
    return derive(pileup.genome.fetch(windows, name="window"), window="upper(window)")


def _build_spliced_windows(
    junctions: DataFrame, pileup: Pileup, settings: AssemblySettings
) -> DataFrame:
    """Concatenate each junction's two flanks into one window. From `seam` on, coordinates are shifted by `skipped`."""
    flanks = derive(
        pileup.genome.with_contig(junctions),
        own_start="jump_start",
        start_pos=f"greatest(jump_start - {settings.padding}, 0)",
        seam=f"least(jump_start + {settings.padding}, contig_length) - start_pos",
        skipped=f"greatest(jump_start + leap - {settings.padding}, 0) - start_pos - seam",
        end_pos=f"jump_start + leap + {settings.padding}",
    ).select(*_WINDOW_KEYS, *SPAN, "seam", "skipped")
    flanks = pileup.genome.fetch(
        flanks, ("start_pos", "start_pos + seam"), "left_flank"
    )
    flanks = pileup.genome.fetch(
        flanks, ("start_pos + seam + skipped", "end_pos"), "right_flank"
    )
    return derive(flanks, window="upper(left_flank || right_flank)").drop(
        "left_flank", "right_flank"
    )


def _get_window_segments(windows: DataFrame) -> DataFrame:
    """Return each window's reference segments, with the `origin` that their offsets are relative to."""
    first_segments = derive(
        windows,
        origin="start_pos",
        end_pos="coalesce(start_pos + seam, end_pos)",
        breakpoint="own_start",
    )
    second_segments = derive(
        windows,
        origin="start_pos + skipped",
        start_pos="origin + seam",
        breakpoint="own_start + leap",
    )
    return union_all(first_segments, second_segments.where("leap != 0")).select(
        *_WINDOW_KEYS, *SPAN, "origin", "breakpoint"
    )


def _find_supported_kmers(
    reads: DataFrame, windows: DataFrame, settings: AssemblySettings
) -> DataFrame:
    """Return each window's non-reference k-mers that have enough read support.

    Support must reach a fraction of the depth at the k-mer's position (`place`), or the lowest depth if it has several.
    Most windows are counted in a single task, without exploding to one row per k-mer. Windows with more than
    `ROWS_PER_SLICE` total bases, or with non-ASCII characters, fall back to a distributed aggregation.
    """
    kmer_sizes = [size + 1 for size in settings.word_sizes]
    rows_per_slice = int(reads.sparkSession.conf.get(*ROWS_PER_SLICE))
    sequences = union_all(
        reads.select(*_WINDOW_KEYS, "bases"),
        windows.selectExpr(*_WINDOW_KEYS, "window AS bases"),
    )
    totals = sequences.groupBy(*_WINDOW_KEYS).agg(
        *aliased_columns(letters="sum(length(bases))", size="sum(octet_length(bases))")
    )
    fallback_windows = totals.where(
        f"size > {rows_per_slice} OR size != letters"
    ).select(*_WINDOW_KEYS)
    fallback_windows, metrics = checkpoint_with_metrics(
        fallback_windows, windows="count(*)"
    )
    windows = windows.select(*_WINDOW_KEYS, "window")
    fallback_kmers = []
    if metrics["windows"]:
        fallback_windows = materialize_lookup_table(fallback_windows)
        fallback_kmers = [
            _aggregate_supported_kmers(
                _clip_reads_to_windows(
                    reads,
                    materialize_lookup_table(
                        windows.join(fallback_windows, _WINDOW_KEYS)
                    ),
                ),
                settings,
            )
        ]
        reads = reads.join(fallback_windows, _WINDOW_KEYS, "left_anti")

    def count_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _WINDOW_KEYS):
            for size in kmer_sizes if batch else ():
                yield supported_words(
                    batch,
                    _WINDOW_KEYS,
                    size,
                    settings.min_support,
                    settings.min_support_percent,
                )

    clipped_reads = _clip_reads_to_windows(
        repartition_for_compute(reads, *reversed(_WINDOW_KEYS)), windows.hint("merge")
    ).where(f"high - low >= {min(kmer_sizes)}")
    clipped_reads = clipped_reads.select(
        *_WINDOW_KEYS, "window", "low", "bases", "copies"
    ).sortWithinPartitions(*_WINDOW_KEYS)
    return union_all(
        derive(
            clipped_reads.mapInArrow(count_kmers, _KMER_SCHEMA),
            words="sort_array(words)",
        ),
        *fallback_kmers,
    )


def _clip_reads_to_windows(reads: DataFrame, windows: DataFrame) -> DataFrame:
    """Join reads to their `window` and clip `bases` to it; `low` and `high` are the resulting window offsets."""
    return derive(
        reads.join(windows, _WINDOW_KEYS),
        low="greatest(offset - clipped_left, 0)",
        bases="substr(left(bases, length(window) - offset + clipped_left), greatest(clipped_left - offset, 0) + 1)",
        high="low + length(bases)",
    )


def _aggregate_supported_kmers(
    clipped_reads: DataFrame, settings: AssemblySettings
) -> DataFrame:
    """Compute the same rows as `_find_supported_kmers` with map-side partial aggregation, which scales to any depth."""
    kmer_sizes_sql = (
        f"explode(array({', '.join(str(size + 1) for size in settings.word_sizes)}))"
    )

    def explode_kmer_positions(spans: DataFrame) -> DataFrame:
        eligible_spans = derive(spans, word_size=kmer_sizes_sql).where(
            "high - low >= word_size"
        )
        return derive(eligible_spans, place="explode(sequence(low, high - word_size))")

    position_keys = [*_WINDOW_KEYS, "word_size", "place"]
    spans = clipped_reads.groupBy(*_WINDOW_KEYS, "low", "high").agg(
        *aliased_columns(copies="sum(copies)")
    )
    depths = (
        explode_kmer_positions(repartition_for_compute(spans, *_WINDOW_KEYS))
        .groupBy(*position_keys)
        .agg(*aliased_columns(depth="sum(copies)"))
    )
    return (
        explode_kmer_positions(
            clipped_reads.where(
                "exists(split(bases, '[^ACGT]+'), stretch -> NOT contains(window, stretch))"
            )
        )
        .transform(derive, word="substr(bases, place - low + 1, word_size)")
        .where(f"NOT contains(window, word) AND {matches('word', '[ACGT]*')}")
        .groupBy(*position_keys, "word")
        .agg(*aliased_columns(support="sum(copies)"))
        .join(depths.hint("merge"), position_keys)
        .groupBy(*_WINDOW_KEYS, "word_size", "word")
        .agg(*aliased_columns(support="sum(support)", depth="min(depth)"))
        .where(
            f"support >= greatest({settings.min_support}, {settings.min_support_percent} * depth / 100)"
        )
        .groupBy(*_WINDOW_KEYS, "word_size")
        .agg(*aliased_columns(words="sort_array(collect_list(struct(word, support)))"))
    )


def _build_pileup_hints(calls: DataFrame, segments: DataFrame) -> DataFrame:
    """Convert pileup calls to alternate paths, to recover variants the graphs miss in repeats longer than a k-mer."""
    alleles = derive(
        calls,
        alt="explode(transform(array_remove(called, 0), n -> alt_alleles[n - 1]))",
    )
    window_alleles = overlap_join(
        alleles.where(f"NOT {is_symbolic('alt')}"),
        segments,
        POSITION,
        SPAN,
        _CONTIG_KEYS,
        width=512,
    )
    alt_paths = derive(
        window_alleles,
        leaves="int(pos - 1 - origin)",
        rejoins="leaves + length(ref_allele)",
    )
    return alt_paths.where("origin + rejoins <= end_pos").selectExpr(
        *_WINDOW_KEYS, "leaves", "rejoins", "alt AS path", "1L AS support"
    )


def _crosses_junction_sql(event: str) -> str:
    return f"(leap != 0 AND {event}.offset < seam AND seam < {event}.offset + length({event}.ref))"


def _merge_duplication_events(alt_sequences: DataFrame) -> DataFrame:
    """Merge all events at a backward junction into one, since novel bases there belong to the inserted copy."""
    ref_length = "element_at(events, -1).offset + length(element_at(events, -1).ref) - events[0].offset"
    merged_event = f"""struct(
        events[0].offset AS offset,
        substr(window, events[0].offset + 1, {ref_length}) AS ref,
        substr(changed, events[0].offset + 1, {ref_length} + length(changed) - length(window)) AS alt)"""
    return derive(
        alt_sequences,
        events=f"if(leap < 0 AND exists(events, e -> {_crosses_junction_sql('e')}), array({merged_event}), events)",
    )


def _resolve_junction_alleles(calls: DataFrame, pileup: Pileup) -> DataFrame:
    """Expand calls that cross a splice point to their full alleles, using the reference between `pos` and `resumes`."""
    ref_span = ("least(pos - 1, resumes)", "greatest(pos, resumes)")
    resolved_calls = derive(
        pileup.genome.fetch(calls.where("resumes IS NOT NULL"), ref_span),
        ref_allele="if(resumes < pos, left(ref_allele, 1), upper(bases))",
        alt_allele="if(resumes < pos, alt_allele || upper(bases), alt_allele)",
    )
    return union_all(
        calls.where("resumes IS NULL"),
        resolved_calls.drop("bases").where("ref_allele != alt_allele"),
    )


def _normalize_calls(calls: DataFrame, pileup: Pileup) -> DataFrame:
    """Left-align and deduplicate calls, keeping the one with the highest ALT depth per sample and variant.

    A call that crosses a splice point takes precedence, because it uses the reads from both breakpoints.
    """
    call_struct = "struct(resumes IS NOT NULL AS is_spliced, ad[1] AS carrying, gt, ad, dp, gq, pl, haplotype_count, event_id)"
    best_calls = (
        left_align(calls, pileup.genome)
        .groupBy("sample_name", *VARIANT_KEYS)
        .agg(*aliased_columns(call=f"max({call_struct})"))
    )
    return best_calls.select("sample_name", *VARIANT_KEYS, "call.*").drop(
        "is_spliced", "carrying"
    )


def _score_reads(reads: DataFrame, loci: DataFrame) -> DataFrame:
    """Align each read to the haplotypes of every locus it overlaps, returning `scores` and aligned spans (`fits`).

    The alignment band widens with the locus's insertions, because a read in a duplication may align to either copy.
    Reads and loci are shuffled once and joined within each task. High-depth windows are salted to limit skew.
    """
    inserted_length = "aggregate(events, 0, (bases, e) -> bases + greatest(length(e.alt) - length(e.ref), 0))"
    locus_spans = loci.select(
        *_WINDOW_KEYS,
        "locus",
        "haplotypes",
        *aliased_columns(
            low="array_min(flatten(haplotypes.events).offset)",
            high="array_max(transform(flatten(haplotypes.events), e -> e.offset + length(e.ref)))",
            band=f"int({_ALIGNMENT_BAND} * (1 + array_max(transform(haplotypes.events, events -> {inserted_length})) div {_ALIGNMENT_BAND}))",
        ),
    )
    reads = reads.selectExpr("*", _READ_ID_SQL, "length(bases) AS size").where(
        "offset + clipped_left + size IS NOT NULL"
    )
    skewed_windows = (
        reads.groupBy(*_WINDOW_KEYS)
        .agg(*aliased_columns(slices=f"ceil(count(*) / {_READS_PER_SLICE})"))
        .where("slices > 1")
    )
    skewed_windows = materialize_lookup_table(skewed_windows)
    partition_keys = [*_WINDOW_KEYS, "slice"]
    locus_spans = locus_spans.join(skewed_windows, _WINDOW_KEYS, "left").where(
        "low IS NOT NULL"
    )
    salted_rows = union_all(
        derive(
            reads.join(skewed_windows, _WINDOW_KEYS, "left"),
            slice="pmod(read_id, coalesce(slices, 1))",
        ),
        derive(locus_spans, slice="explode(sequence(0, coalesce(slices, 1) - 1))"),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, partition_keys):
            yield from haplotype_fits(
                batch,
                partition_keys,
                ["read_id", *_WINDOW_KEYS, "copies"],
                _ALIGNMENT_BAND,
            )

    scored_reads = (
        repartition_for_compute(salted_rows, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .mapInArrow(score_batches, _READ_SCORE_SCHEMA)
    )
    return derive(scored_reads, scores="fits.score").where(
        f"array_max(scores) >= {_MIN_SCORE}"
    )


def _compute_read_support(scored_reads: DataFrame, loci: DataFrame) -> DataFrame:
    """Compute `lead` per read and event: the capped Phred margin between the best haplotypes with and without it.

    A read that better matches another overlapping variant does not support REF. At a locus with a long indel, the
    longer allele attracts more reads, so only reads spanning the event's first breakpoint count (except for duplications).
    Spliced windows report only junction events and events that always co-occur with one.
    """
    lacks_junction = f"NOT exists(h.events, other -> {_crosses_junction_sql('other')})"
    is_reportable = f"""if(leap = 0,
        start_pos + e.offset BETWEEN own_start AND own_end - 1,
        NOT exists(haplotypes, h -> array_contains(h.events, e) AND {lacks_junction}))"""
    overlaps_event = "e.offset < event.offset + length(event.ref) AND event.offset < e.offset + length(e.ref)"
    offset_shift = "if(e.offset < event.offset, greatest(length(e.alt) - length(e.ref), e.offset - event.offset), 0)"
    is_tandem_duplication = f"""length(event.alt) > {_LONG_VARIANT_LENGTH + 1}
        AND event.alt = substr(haplotypes[0].bases, event.offset + 1, length(event.alt))"""
    events = derive(
        loci,
        event=f"explode(filter(array_distinct(flatten(haplotypes.events)), e -> {is_reportable}))",
        pos="start_pos + event.offset + 1 + if(event.offset >= seam, skipped, 0)",
        resumes=only_if(
            _crosses_junction_sql("event"),
            "start_pos + skipped + event.offset + length(event.ref)",
        ),
        ref_allele="event.ref",
        alt_allele="event.alt",
        carriers="transform(haplotypes, h -> array_contains(h.events, event))",
        unchanged=f"transform(haplotypes, h -> NOT exists(h.events, e -> {overlaps_event}))",
        anchors=f"transform(haplotypes, h -> aggregate(h.events, event.offset + 1, (at, e) -> at + {offset_shift}))",
        has_long_change=f"exists(flatten(haplotypes.events), e -> abs(length(e.alt) - length(e.ref)) > {_LONG_VARIANT_LENGTH})",
        is_duplication=f"coalesce(resumes < pos, {is_tandem_duplication})",
        event_id="xxhash64(pos, ref_allele, alt_allele, resumes)",
    ).select(
        *_WINDOW_KEYS,
        "locus",
        *_CALL_COLUMNS,
        "carriers",
        "unchanged",
        "anchors",
        "has_long_change",
    )
    read_support = derive(
        scored_reads.join(materialize_lookup_table(events), [*_WINDOW_KEYS, "locus"]),
        haplotype_count="size(carriers)",
        best_with="array_max(filter(scores, (score, n) -> carriers[n]))",
        best_without="array_max(filter(scores, (score, n) -> NOT carriers[n]))",
        shows_ref="array_max(filter(scores, (score, n) -> unchanged[n])) = best_without",
        lead=f"greatest(least({_PHRED_PER_POINT} * (best_with - best_without), {_MAX_READ_PHRED}), -{_MAX_READ_PHRED})",
        best="int(array_position(scores, array_max(scores))) - 1",
        crosses=f"anchors[best] BETWEEN fits[best].first + {_FLANK} AND fits[best].last - {_FLANK}",
    ).where("crosses OR is_duplication OR NOT has_long_change")
    return read_support.select(
        *_WINDOW_KEYS,
        "read_id",
        "copies",
        *_CALL_COLUMNS,
        "haplotype_count",
        "lead",
        "shows_ref",
        "crosses",
    )


def _genotype_events(read_support: DataFrame, ploidy: int) -> DataFrame:
    """Call the most likely allele dosage for each event and drop homozygous-reference events.

    A long duplication retains both reference breakpoints, so at dosage k its junction accounts for k / (2 * ploidy + k)
    of the breakpoint reads. Every haplotype has the reference end, so REF depth is the depth there minus the junction reads.
    """

    def log_likelihood_ratio_sql(alt_fraction: Fraction) -> str:
        """Return SQL for the Phred-scaled likelihood ratio of `alt_fraction` of the reads carrying the event versus none."""
        if alt_fraction == 1:
            return "sum(copies * lead)"
        numerator, denominator = alt_fraction.as_integer_ratio()
        return f"sum(copies * 10 * log10(({denominator - numerator} + {numerator} * pow(10, lead / 10)) / {denominator}))"

    dosages = range(1, ploidy + 1)
    junction_support = ", ".join(
        log_likelihood_ratio_sql(Fraction(dosage, 2 * ploidy + dosage))
        for dosage in dosages
    )
    default_support = ", ".join(
        log_likelihood_ratio_sql(Fraction(dosage, ploidy)) for dosage in dosages
    )
    alt_depth = "sum(if(lead > 0, copies, 0))"
    ref_depth = f"""greatest(
        sum(if({_IS_REF_READ_SQL}, copies, 0)),
        sum(if(is_duplication AND crosses AND (resumes IS NULL OR lead < 0), copies, 0)) - {alt_depth})"""
    aggregations = aliased_columns(
        ad=f"cast(array({ref_depth}, {alt_depth}) AS array<int>)",
        support=f"if(resumes < pos, array(0D, {junction_support}), array(0D, {default_support}))",
        at_junction=f"sum(if(lead = {_MAX_READ_PHRED}, copies, 0))",
        at_old_end="sum(if(crosses, copies, 0))",
    )
    supported_events = (
        read_support.groupBy(*_CONTIG_KEYS, *_CALL_COLUMNS, "haplotype_count")
        .agg(*aggregations)
        .where("array_max(support) >= 0.5")
    )
    return derive(
        (
            _with_duplication_dosages(supported_events, ploidy)
            if ploidy > 2
            else supported_events
        ),
        pl=f"transform(support, value -> {rounded_pl('array_max(support) - value')})",
        dose=f"int(array_position(slice(pl, 2, {ploidy}), 0))",
        gt=join_array(
            f"concat(array_repeat(0, {ploidy} - dose), array_repeat(1, dose))", "/"
        ),
        dp="ad[0] + ad[1]",
        gq=genotype_quality("pl"),
    ).select(
        *_CONTIG_KEYS, *_CALL_COLUMNS, "gt", "ad", "dp", "gq", "pl", "haplotype_count"
    )


def _with_duplication_dosages(events: DataFrame, ploidy: int) -> DataFrame:
    """Rescore the heterozygous dosages of short duplications from read counts at the junction and the reference end.

    Only reads spanning the whole duplicated segment can confirm REF, so per-read likelihoods overestimate the dosage.
    """
    count_terms = f"at_junction * log10(dose) + at_old_end * log10({ploidy})"
    log_likelihood = (
        f"10 * ({count_terms} - (at_junction + at_old_end) * log10({ploidy} + dose))"
    )
    het_support = f"transform(by_dose, value -> value - array_max(by_dose) + array_max(slice(support, 2, {ploidy - 1})))"
    adjusted_support = f"concat(array(0D), {het_support}, array(support[{ploidy}]))"
    return derive(
        events,
        by_dose=f"transform(sequence(1, {ploidy - 1}), dose -> {log_likelihood})",
        support=f"if(is_duplication AND resumes IS NULL, {adjusted_support}, support)",
    )
