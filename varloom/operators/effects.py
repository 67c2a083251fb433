"""Annotate variants with their region in each nearby transcript and their predicted effect on the protein."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from varloom.execution import repartition_for_compute, materialize_lookup_table
from varloom.functions import derive, only_if
from varloom.functions.alleles import is_symbolic
from varloom.functions.sequence import amino_acid, orient_to_strand, translate_codons
from varloom.operators.intervals import SPAN, overlap_join
from varloom.operators.layouts import oriented, touches, transcript_layouts
from varloom.operators.normalization import VARIANT_KEYS

IMPACTS = ("HIGH", "MODERATE", "LOW", "MODIFIER")
SEVERITY_SQL = f"array_position(array{IMPACTS}, impact)"
FLANK = 5000

_REGION_SQL = f"""CASE
    WHEN transcript_id IS NULL THEN 'intergenic_region'
    WHEN span_last < extent_first THEN 'upstream_gene_variant'
    WHEN span_first > extent_last THEN 'downstream_gene_variant'
    WHEN {touches("introns", high="s.first + 1")} THEN 'splice_donor_variant'
    WHEN {touches("introns", low="s.last - 1")} THEN 'splice_acceptor_variant'
    WHEN is_coding AND {touches("numbered")} THEN 'cds'
    WHEN is_coding AND {touches("exons", high="coding_first - 1")} THEN '5_prime_UTR_variant'
    WHEN is_coding AND {touches("exons", low="coding_last + 1")} THEN '3_prime_UTR_variant'
    WHEN {touches("exons")} THEN 'non_coding_transcript_exon_variant'
    WHEN span_last < tx_first THEN 'upstream_gene_variant'
    WHEN span_first > tx_last THEN 'downstream_gene_variant'
    ELSE 'intron_variant' END"""

# Splice region: bases 3 to 8 from either end of an intron, plus the three adjacent exonic bases on each side.
_NEAR_SPLICE_SQL = f"""
    {touches("introns", "s.first + 2", "s.first + 7")}
    OR {touches("introns", "s.last - 7", "s.last - 2")}
    OR {touches("slice(exons, 1, size(exons) - 1)", low="s.last - 2")}
    OR {touches("slice(exons, 2, size(exons))", high="s.first + 2")}"""

_CODING_EFFECT_SQL = """CASE
    WHEN region != 'cds' THEN NULL
    WHEN growth % 3 != 0 THEN 'frameshift_variant'
    WHEN growth > 0 THEN 'inframe_insertion'
    WHEN growth < 0 THEN 'inframe_deletion'
    WHEN startswith(cds_bases, 'ATG') AND NOT startswith(edited, 'ATG') THEN 'start_lost'
    WHEN array_contains(zip_with(old_aas, new_aas, (old, new) -> old != '*' AND new = '*'), true) THEN 'stop_gained'
    WHEN array_contains(zip_with(old_aas, new_aas, (old, new) -> old = '*' AND new != '*'), true) THEN 'stop_lost'
    WHEN old_aas != new_aas THEN 'missense_variant'
    ELSE 'synonymous_variant' END"""

_CODING_IMPACT_SQL = """CASE
    WHEN coding_effect IN ('frameshift_variant', 'start_lost', 'stop_gained', 'stop_lost') THEN 'HIGH'
    WHEN coding_effect IN ('missense_variant', 'inframe_insertion', 'inframe_deletion') THEN 'MODERATE'
    WHEN coding_effect = 'synonymous_variant' THEN 'LOW' END"""


def annotate_regions(
    variants: DataFrame,
    transcripts: DataFrame,
    flank: int = FLANK,
    details: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct, non-symbolic variant and transcript within `flank` bases.

    A variant with no nearby transcript gets a single intergenic row. Adds `region`, `distance` and
    `near_splice`, and keeps the transcript layout and `protein` for downstream steps. Optional
    per-variant `details` are left-joined while the rows are still narrow, before sequences are added.
    """
    layouts = materialize_lookup_table(
        derive(transcript_layouts(transcripts), protein=translate_codons("cds_bases"))
    )
    nearby = _find_nearby_transcripts(variants, layouts, flank, details)
    nearby = nearby.join(layouts.drop("chrom"), "transcript_id", "left")
    span_first, span_last = oriented("low", "high")
    return derive(
        nearby,
        span_first=span_first,
        span_last=span_last,
        region=_REGION_SQL,
        distance=only_if(
            "transcript_id IS NOT NULL",
            "greatest(tx_first - span_last, span_first - tx_last, 0)",
        ),
        near_splice=f"if(span_last >= extent_first AND span_first <= extent_last, {_NEAR_SPLICE_SQL}, false)",
        transcript_id="coalesce(transcript_id, '')",
        cds_bases=only_if("distance = 0 OR region = 'cds'", "cds_bases"),
        protein=only_if("cds_bases IS NOT NULL", "protein"),
    )


def _find_nearby_transcripts(
    variants: DataFrame, layouts: DataFrame, flank: int, details: DataFrame | None
) -> DataFrame:
    """Return each variant's span (`low` to `high`, excluding an indel's anchor base) and nearby transcript IDs."""
    distinct_variants = (
        variants.where(f"NOT {is_symbolic('alt_allele')}")
        .select(*VARIANT_KEYS)
        .distinct()
    )
    is_anchored = "length(ref_allele) NOT IN (1, length(alt_allele)) AND left(ref_allele, 1) = left(alt_allele, 1)"
    spans = derive(
        repartition_for_compute(distinct_variants, *VARIANT_KEYS),
        low=f"pos + int({is_anchored})",
        high="pos + length(ref_allele) - 1",
    )
    if details is not None:
        spans = spans.join(details, VARIANT_KEYS, "left")
    padded_transcripts = layouts.selectExpr(
        "chrom",
        "transcript_id",
        f"start_pos - {flank} AS start_pos",
        f"end_pos + {flank} AS end_pos",
    )
    variant_window = Window.partitionBy(*VARIANT_KEYS).orderBy(
        asc_nulls_last("transcript_id")
    )
    return (
        overlap_join(
            spans,
            materialize_lookup_table(padded_transcripts),
            ("low - 1", "high"),
            SPAN,
            width=4096,
            how="left",
        )
        .withColumn("place", row_number().over(variant_window))
        .where("transcript_id IS NOT NULL OR place = 1")
        .select(*spans.columns, "transcript_id")
    )


def annotate_effects(variant_regions: DataFrame) -> DataFrame:
    """Add `annotation` and `impact` to the output of `annotate_regions`.

    CDS variants also get `cds_pos`, `aa_pos`, `coding_effect` and `coding_impact`; the last two ignore
    nearby splice sites. For substitutions, `ref_aa` and `alt_aa` hold the affected amino acids.
    """
    is_splice_site = "region IN ('splice_donor_variant', 'splice_acceptor_variant')"
    splice_suffix = (
        f"if(near_splice AND NOT {is_splice_site}, '&splice_region_variant', '')"
    )
    noncoding_impact = f"CASE WHEN {is_splice_site} THEN 'HIGH' WHEN near_splice THEN 'LOW' ELSE 'MODIFIER' END"
    return derive(
        _with_codon_changes(variant_regions),
        cds_pos="array_min(edits.place)",
        aa_pos="int((cds_pos + 2) div 3)",
        ref_aa="array_join(old_aas, '')",
        alt_aa="array_join(new_aas, '')",
        coding_effect=_CODING_EFFECT_SQL,
        coding_impact=_CODING_IMPACT_SQL,
        annotation=f"concat(coalesce(coding_effect, region), {splice_suffix})",
        impact=f"coalesce(coding_impact, {noncoding_impact})",
    ).drop("edits", "codons", "edited", "old_aas", "new_aas")


def _with_codon_changes(variant_regions: DataFrame) -> DataFrame:
    """Apply each substitution to the CDS, one edit per overlapping CDS span, and translate the affected codons."""
    first = "greatest(s.first, span_first)"
    last = "least(s.last, span_last)"
    edit = f"""struct(
        int(s.before + {first} - s.first + 1) AS place,
        substr({orient_to_strand("alt_allele")}, {first} - span_first + 1, {last} - {first} + 1) AS bases)"""
    affected_codons = "flatten(transform(edits, e -> sequence((e.place + 2) div 3, (e.place + length(e.bases) + 1) div 3)))"
    complete_codons = f"filter(sort_array(array_distinct({affected_codons})), n -> 3 * n <= length(cds_bases))"

    def amino_acids_sql(bases: str) -> str:
        return f"transform(codons, n -> {amino_acid(f'substr({bases}, 3 * n - 2, 3)')})"

    return derive(
        variant_regions,
        growth="length(alt_allele) - length(ref_allele)",
        edits=only_if(
            "region = 'cds'",
            f"transform(filter(numbered, s -> {first} <= {last}), s -> {edit})",
        ),
        codons=only_if("growth = 0", complete_codons),
        edited=only_if(
            "growth = 0",
            "aggregate(edits, cds_bases, (text, e) -> overlay(text, e.bases, e.place))",
        ),
        old_aas=amino_acids_sql("cds_bases"),
        new_aas=amino_acids_sql("edited"),
    )
