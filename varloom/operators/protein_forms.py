"""Predict the protein sequences in a cohort by applying all of each sample's majority variants together.

Per-variant effect prediction misses two changes in one codon, or a second indel that restores the
reading frame. Here samples with the same changes in a transcript are grouped first, so each
distinct set of changes is applied and translated once.
"""

from pyspark.sql import DataFrame

from varloom.execution import (
    checkpoint,
    repartition_for_compute,
    materialize_lookup_table,
    union_all,
)
from varloom.functions import derive, aliased_columns
from varloom.functions.genotypes import alt_thousandths
from varloom.functions.sequence import orient_to_strand, translate_codons
from varloom.operators.intervals import POSITION, SPAN, overlap_join

_CHANGE_COLUMNS = ["pos", "ref_size", "alt"]


def with_untyped_samples(variants: DataFrame) -> DataFrame:
    """Add `untyped`, the samples with no reads for any allele. Must be called before records are split."""
    return derive(
        variants,
        untyped="filter(genotypes, g -> coalesce(array_max(g.ad), 0) <= 0).sample_name",
    )


def compute_protein_forms(
    variants: DataFrame, transcripts: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Return one row per coding transcript and distinct `protein`, with `samples`, their `share` and `is_reference`.

    `variants` are normalized rows of the `cohort` with their `untyped` samples. Only variants whose REF
    matches the genome and lies within one CDS interval are used. A sample that is untyped at any of a
    transcript's variants is excluded from that transcript. For other samples, variants supported by over
    half of their reads are applied in position order, skipping any that overlap one already applied.
    """
    coding_transcripts = checkpoint(
        transcripts.where("cds_bases IS NOT NULL").drop("exons", *SPAN)
    )
    sample_groups = checkpoint(_group_samples_by_changes(variants, coding_transcripts))
    all_samples = cohort.agg(
        *aliased_columns(names="max(sort_array(genotypes.sample_name))")
    ).scalar()
    assigned_samples = sample_groups.groupBy("transcript_id").agg(
        *aliased_columns(listed="flatten(collect_list(samples))")
    )
    reference_groups = derive(
        coding_transcripts.select("transcript_id")
        .join(assigned_samples, "transcript_id", "left")
        .withColumn("everyone", all_samples),
        samples="array_except(coalesce(everyone, array()), coalesce(listed, array()))",
    )
    forms = union_all(
        sample_groups.where("changes IS NOT NULL"),
        reference_groups.select("transcript_id", "samples"),
    )
    translated = derive(
        repartition_for_compute(forms, "transcript_id").join(
            coding_transcripts.hint("merge"), "transcript_id"
        ),
        bases=f"if(changes IS NULL, cds_bases, {orient_to_strand(_apply_changes_sql())})",
        protein=f"substring_index({translate_codons('bases')}, '*', 1)",
    )
    proteins = translated.groupBy("transcript_id", "protein").agg(
        *aliased_columns(
            samples="sort_array(flatten(collect_list(samples)))",
            is_reference="any(changes IS NULL)",
        )
    )
    share = (
        "size(samples) / sum(size(samples)) OVER (PARTITION BY transcript_id) AS share"
    )
    return proteins.where("size(samples) > 0").selectExpr(
        "transcript_id", "protein", "samples", share, "is_reference"
    )


def _group_samples_by_changes(
    variants: DataFrame, coding_transcripts: DataFrame
) -> DataFrame:
    """Group each transcript's `samples` by their list of `changes`, which is null for untyped samples."""
    carriers = f"filter(genotypes, g -> {alt_thousandths('get(g.ad, 0)', 'get(g.ad, 1)')} > 500).sample_name"
    fields = aliased_columns(
        ref_size="length(ref_allele)",
        alt="upper(alt_allele)",
        rank="struct(record_id, alt_index)",
    )
    valid_variants = variants.where("ref_ok").select(
        "chrom", "pos", "untyped", *fields, *aliased_columns(carriers=carriers)
    )
    cds_intervals = materialize_lookup_table(
        coding_transcripts.selectExpr("transcript_id", "chrom", "inline(cds)")
    )
    sample_variants = derive(
        overlap_join(valid_variants, cds_intervals, POSITION, SPAN).where(
            "pos - 1 + ref_size <= end_pos"
        ),
        is_untyped="explode(array(false, true))",
        sample_name="explode(if(is_untyped, untyped, carriers))",
    )
    change_struct = (
        f"struct({', '.join(f'next.{name} AS {name}' for name in _CHANGE_COLUMNS)})"
    )
    non_overlapping_changes = f"""aggregate(
        sort_array(collect_list(struct(pos, rank, ref_size, alt))),
        cast(array() AS array<struct<pos bigint, ref_size int, alt string>>),
        (taken, next) -> if(next.pos < try_element_at(taken, -1).pos + try_element_at(taken, -1).ref_size,
            taken, concat(taken, array({change_struct}))))"""
    return (
        sample_variants.groupBy("transcript_id", "sample_name", *_CHANGE_COLUMNS)
        .agg(*aliased_columns(rank="min(rank)", is_untyped="any(is_untyped)"))
        .groupBy("transcript_id", "sample_name")
        .agg(
            *aliased_columns(
                changes=f"if(any(is_untyped), NULL, {non_overlapping_changes})"
            )
        )
        .groupBy("transcript_id", "changes")
        .agg(*aliased_columns(samples="collect_list(sample_name)"))
    )


def _apply_changes_sql() -> str:
    """Build SQL that applies `changes` to the spliced plus-strand bases, in reverse order to keep offsets valid."""
    spliced_offset = "aggregate(slice(cds, 1, n), 0L, (total, earlier) -> total + earlier.end_pos - earlier.start_pos)"
    edits = f"""flatten(transform(cds, (span, n) -> transform(
        filter(changes, c -> span.start_pos < c.pos AND c.pos - 1 + c.ref_size <= span.end_pos),
        c -> struct(int({spliced_offset} + c.pos - span.start_pos) AS at, c.ref_size AS size, c.alt AS alt))))"""
    return f"aggregate(reverse({edits}), {orient_to_strand('cds_bases')}, (text, e) -> overlay(text, e.alt, e.at, e.size))"
