"""Left-align and trim variants to a canonical form (Tan et al. 2015), validating REF against the genome.

Reference bases are looked up once per distinct allele. The result is then joined back to the full records.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from varloom.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    repartition_for_compute,
    materialize_lookup_table,
    total_bytes,
    union_all,
)
from varloom.functions import derive
from varloom.functions.alleles import allele_type
from varloom.functions.sequence import common_prefix_length, common_suffix_length
from varloom.functions.text import matches
from varloom.operators.genome import Genome
from varloom.operators.multiallelics import split_multiallelics

VARIANT_KEYS = ["chrom", "pos", "ref_allele", "alt_allele"]
INITIAL_FLANK_SIZE = 1024

_ALLELE_KEYS = ["chrom", "pos", "ref_allele", "alt_alleles"]
_BASES_PATTERN = "[ACGTN]+"
_ID_FIELDS = {
    "chrom": "chrom",
    "pos": "pos",
    "ref": "ref_allele",
    "alt": "array_join(alt_alleles, ',')",
}


@dataclass(frozen=True)
class NormalizationSettings:
    """Settings for joining records at the same site, formatting variant IDs and filtering sites.

    `site_filter` is a SQL predicate in which {AC} is the allele count of the record's most frequent alternate.
    """

    join_sites: bool = False
    id_pattern: str = "{chrom}:{pos}:{pos}:{ref}:{alt}"
    site_filter: str = "{AC} > 0"

    def __post_init__(self):
        if unknown_fields := {
            name for _, name, _, _ in Formatter().parse(self.id_pattern)
        } - {None, *_ID_FIELDS}:
            raise ValueError(
                f"An ID pattern may name {list(_ID_FIELDS)}, but not {sorted(unknown_fields)}"
            )


def retry_with_wider_flank(
    alleles: DataFrame, transform: Callable[[DataFrame, int], DataFrame], flank: int
) -> DataFrame:
    """Apply `transform(df, flank)`, retrying with a wider flank for the few rows that it flags as `ran_out`.

    The number of passes is logarithmic in the length of the longest repeat. The result is a lookup table.
    """
    resolved_dfs, pending, size_bytes = [], alleles, 0
    while True:
        result = transform(repartition_for_compute(pending, *pending.columns), flank)
        result, metrics = checkpoint_with_metrics(
            result, size=total_bytes(result), pending="count_if(ran_out)"
        )
        resolved_dfs.append(result.where("NOT ran_out").drop("ran_out"))
        size_bytes += metrics["size"]
        if not metrics["pending"]:
            return broadcast_if_small(union_all(*resolved_dfs), size_bytes)
        pending = result.where("ran_out").select(*alleles.columns)
        flank = flank * 16


def left_align(
    variants: DataFrame, genome: Genome, flank: int = INITIAL_FLANK_SIZE
) -> DataFrame:
    """Left-align, trim and uppercase biallelic rows. Adds `shift` and `ref_ok`; REF mismatches are not shifted."""
    aligned = left_align_records(
        derive(variants, alt_alleles="array(alt_allele)"), genome, flank
    )
    return derive(aligned, alt_allele="alt_alleles[0]").select(
        *variants.columns, "shift", "ref_ok"
    )


def left_align_records(
    variants: DataFrame, genome: Genome, flank: int = INITIAL_FLANK_SIZE
) -> DataFrame:
    """Left-align a record's alleles together as in `left_align`, trimming only the bases that all of them share."""
    uppercased = derive(
        variants,
        ref_allele="upper(ref_allele)",
        alt_alleles="transform(alt_alleles, alt -> upper(alt))",
    )
    normalized_alleles = retry_with_wider_flank(
        uppercased.select(*_ALLELE_KEYS).distinct(),
        partial(_left_align_alleles, genome),
        flank,
    )
    # Most records are already normalized. The rest are few enough to broadcast, so no genotypes are shuffled.
    is_normalized = (
        "ref_ok AND shift = 0 AND new_ref = ref_allele AND new_alts = alt_alleles"
    )
    corrections = materialize_lookup_table(
        derive(
            normalized_alleles.where(f"({is_normalized}) IS NOT TRUE"),
            is_amended="true",
        )
    )
    aligned = derive(
        uppercased.dropna(subset=_ALLELE_KEYS).join(corrections, _ALLELE_KEYS, "left"),
        shift="if(is_amended, shift, 0)",
        ref_ok="if(is_amended, ref_ok, true)",
        pos="pos - shift",
        ref_allele="if(is_amended, new_ref, ref_allele)",
        alt_alleles="if(is_amended, new_alts, alt_alleles)",
    )
    return aligned.select(*variants.columns, "shift", "ref_ok")


def _left_align_alleles(genome: Genome, alleles: DataFrame, flank: int) -> DataFrame:
    """Left-align alleles by prepending the reference flank, then trimming their common suffix and prefix."""
    is_same_length = "forall(alt_alleles, alt -> length(alt) = length(ref_allele))"
    flank_length = f"if({is_same_length}, 0, greatest(least(pos - 1, {flank}), 0))"
    is_valid_alt = f"alt != ref_allele AND {matches('alt', _BASES_PATTERN)}"
    all_alts_valid = (
        f"size(alt_alleles) > 0 AND forall(alt_alleles, alt -> {is_valid_alt})"
    )
    trim_allele = "string(substr({0}, head + 1, length({0}) - tail - head))".format
    return derive(
        genome.fetch(
            derive(alleles, before=flank_length),
            ("pos - 1 - before", "pos - 1 + length(ref_allele)"),
        ),
        ref_ok="ref_allele != '' AND upper(substr(bases, before + 1)) = ref_allele",
        ref="binary(concat(upper(left(bases, before)), ref_allele))",
        alts="transform(alt_alleles, alt -> binary(concat(upper(left(bases, before)), alt)))",
        movable=f"ref_ok AND {matches('ref_allele', _BASES_PATTERN)} AND {all_alts_valid}",
        shorter="least(length(ref), array_min(transform(alts, alt -> length(alt))))",
        common=f"if(movable, array_min(transform(alts, alt -> {common_suffix_length('ref', 'alt', 'shorter')})), 0)",
        tail="least(common, shorter - 1)",
        head=f"if(movable, array_min(transform(alts, alt -> {common_prefix_length('ref', 'alt', 'shorter - tail - 1')})), 0)",
        ran_out="movable AND common = shorter AND before < pos - 1",
        shift="if(movable, before - head, 0)",
        new_ref=f"if(movable, {trim_allele('ref')}, ref_allele)",
        new_alts=f"if(movable, transform(alts, alt -> {trim_allele('alt')}), alt_alleles)",
    ).select(*_ALLELE_KEYS, "ref_ok", "ran_out", "shift", "new_ref", "new_alts")


def drop_monomorphic(
    variants: DataFrame, site_filter: str = NormalizationSettings.site_filter
) -> DataFrame:
    """Keep the rows that pass the site filter, by default those with a positive alternate allele count."""
    is_joined = dict(variants.dtypes)["ac"].startswith("array")
    return variants.where(
        site_filter.replace("{AC}", "array_max(ac)" if is_joined else "ac")
    )


def set_variant_id(
    variants: DataFrame, pattern: str = NormalizationSettings.id_pattern
) -> DataFrame:
    id_parts = []
    for text, name, _, _ in Formatter().parse(pattern):
        id_parts += [lit(text), expr(_ID_FIELDS[name]) if name else lit("")]
    return variants.withColumn("variant_id", concat_ws("", *id_parts))


def with_variant_type(split_variants: DataFrame) -> DataFrame:
    return derive(split_variants, variant_type=allele_type("ref_allele", "alt_allele"))


def normalize_variants(
    variants: DataFrame,
    genome: Genome,
    settings: NormalizationSettings = NormalizationSettings(),
    ploidy: int = 2,
) -> DataFrame:
    """Split, drop unused alternates, left-align and set IDs. Adds `variant_type`; does not deduplicate rows."""
    aligned = left_align(
        drop_monomorphic(split_multiallelics(variants, ploidy), settings.site_filter),
        genome,
    )
    return set_variant_id(with_variant_type(aligned), settings.id_pattern).drop(
        "af", "shift"
    )
