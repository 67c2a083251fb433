"""Per-sample genotype calling from the pileup, at any ploidy (Li 2011).

An observation has probability 1 - e given the observed allele and e / 3 given any other. Relative to a
genotype without that allele, it therefore contributes a fixed log-likelihood ratio for each allele dosage.
One sum per allele and dosage is enough to compute every genotype likelihood, at any depth.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.functions import bind, derive
from varloom.functions.alleles import NON_REF
from varloom.functions.genotypes import (
    MAX_GENOTYPE_QUALITY,
    MAX_GENOTYPES,
    alleles_at,
    genotype_quality,
    max_allele_count,
    transform_genotypes,
)
from varloom.functions.tally import collapse_reference_runs
from varloom.functions.text import join_array
from varloom.operators.genome import Genome
from varloom.operators.intervals import merge_intervals
from varloom.operators.pileup import (
    PIECE_KEYS,
    PositionAggregator,
    Pileup,
    WeightFunction,
)

CALL_COLUMNS = [
    "sample_name",
    "chrom",
    "pos",
    "ref_allele",
    "alt_alleles",
    "gt",
    "ad",
    "dp",
    "gq",
    "pl",
]

_MAX_INT = 2**31 - 1


def _observation_support(dosage: int, ploidy: int) -> WeightFunction:
    """Build a weight function for an observation's Phred-scaled support for a genotype with `dosage` copies of its allele."""

    def log_likelihood_ratio(quality: np.ndarray, is_reverse: np.ndarray) -> np.ndarray:
        error_prob = np.minimum(10 ** (-quality / 10), 0.75)
        return 10 * np.log10(
            (dosage * (1 - error_prob) + (ploidy - dosage) * error_prob / 3)
            / ploidy
            / (error_prob / 3)
        )

    return log_likelihood_ratio


def rounded_pl(phred: str) -> str:
    """Return SQL that converts a Phred-scaled value to a PL entry, rounded half up and capped at the int32 maximum."""
    return f"cast(least(floor({phred} + 0.5D), {_MAX_INT}) AS int)"


def min_non_ref_pl_columns(ploidy: int) -> list[str]:
    """Return the names of the columns holding the minimum PL for each non-REF dosage from 1 to `ploidy`."""
    return [f"pl_{dosage}" for dosage in range(1, ploidy + 1)]


def make_reference_block_condenser(
    ploidy: int, gq_bands: Sequence[int] | None
) -> PositionAggregator:
    """Build an aggregator that merges non-variant positions in the same GQ band into a reference block (`run`).

    Each block keeps the minimum of `gq` and of each of the `min_non_ref_pl_columns`. If `gq_bands` is None,
    merging is lossless: positions are merged only when these values and their depth are identical.
    """
    gq_values = range(MAX_GENOTYPE_QUALITY + 1)
    band_by_gq = np.array(
        [
            max(
                (lower_bound for lower_bound in gq_bands or () if lower_bound <= gq),
                default=gq,
            )
            for gq in gq_values
        ]
    )
    field_names = ["gq", *min_non_ref_pl_columns(ploidy)]

    def merge_reference_blocks(positions: pa.RecordBatch) -> pa.RecordBatch:
        hom_ref_gain, *het_gains = (
            positions["ref"].field(f"gain_{dosage}").to_numpy()
            for dosage in range(ploidy, 0, -1)
        )
        non_ref_pls = [
            np.minimum(np.floor(hom_ref_gain - gain + 0.5), _MAX_INT).astype(np.int32)
            for gain in (*het_gains, 0)
        ]
        gq = np.min(non_ref_pls, axis=0, initial=MAX_GENOTYPE_QUALITY)
        band = band_by_gq[gq]
        if gq_bands is None:
            position_stats = np.stack(
                [positions["ref"].field("reads").to_numpy(), *non_ref_pls]
            )
            band = np.cumulative_sum(
                np.diff(position_stats).any(axis=0), include_initial=True
            )
        return collapse_reference_runs(
            positions, PIECE_KEYS, band, dict(zip(field_names, (gq, *non_ref_pls)))
        )

    min_fields = ", ".join(f"{name} int" for name in field_names)
    depths_field = "depths array<struct<dp int, positions bigint>>"
    return PositionAggregator(
        merge_reference_blocks,
        f"run struct<{min_fields}, end_pos bigint, {depths_field}, previous_end bigint, is_whole boolean>",
    )


def genotype_positions(
    pileup: Pileup,
    ploidy: int = 2,
    varying_only: bool = False,
    aggregator: PositionAggregator | None = None,
) -> DataFrame:
    """Genotype each position from `Pileup.tally`, adding its total depth `dp` and `ref_depth`.

    `call` holds the variant genotype and is null at homozygous-reference positions, where `gq` and the
    `min_non_ref_pl_columns` give the reference confidence.
    """
    weight_functions = {
        f"gain_{dosage}": _observation_support(dosage, ploidy)
        for dosage in range(1, ploidy + 1)
    }
    positions = pileup.tally(
        varying_only,
        aggregator,
        reads=lambda quality, is_reverse: 1,
        **weight_functions,
    )
    non_ref_allele = f"struct('{NON_REF}' AS allele, {', '.join(f'0D AS {name}' for name in ['reads', *weight_functions])})"
    alleles = f"concat(array(ref), {'others' if ploidy == 2 else _top_alt_alleles_sql(ploidy)}, array({non_ref_allele}))"

    def genotype_support_sql(allele_indices: list[str]) -> str:
        """Return SQL for a genotype's log-likelihood ratio, counting each allele once at its last occurrence."""
        terms = []
        for n, allele_index in enumerate(allele_indices):
            cases = " ".join(
                f"WHEN {allele_indices[k]} THEN alleles[{allele_index}].gain_{n + 1 - k}"
                for k in range(n + 1)
            )
            repeat_case = (
                f"WHEN {allele_indices[n + 1]} THEN 0" if n + 1 < ploidy else ""
            )
            terms.append(f"CASE {allele_index} {repeat_case} {cases} END")
        return " + ".join(terms)

    pl = bind(
        f"transform(support, value -> {rounded_pl('best - value')})",
        support=transform_genotypes("size(alleles)", ploidy, genotype_support_sql),
        best="array_max(support)",
    )
    non_ref_dosages = transform_genotypes(
        "size(alleles)",
        ploidy,
        lambda allele_indices: " + ".join(f"least({n}, 1)" for n in allele_indices),
    )
    pl_columns = dict(enumerate(min_non_ref_pl_columns(ploidy), 1))
    min_pl_fields = ", ".join(
        f"array_min(filter(pl, (value, n) -> changed[n] = {dosage})) AS {name}"
        for dosage, name in pl_columns.items()
    )
    call_struct = "struct(alleles.allele AS observed, cast(alleles.reads AS array<int>) AS ad, pl AS pl)"
    depth = "int(aggregate(alleles, 0D, (total, a) -> total + a.reads))"
    variant_struct = bind(
        f"struct({depth} AS dp, {min_pl_fields}, if(pl[0] > 0, {call_struct}, NULL) AS call)",
        alleles=alleles,
        pl=pl,
        changed=non_ref_dosages,
    )
    ref_gains = ["0", *(f"ref.{name}" for name in weight_functions)]
    ref_only_pl_fields = ", ".join(
        f"{rounded_pl(f'{ref_gains[ploidy]} - {ref_gains[ploidy - dosage]}')} AS {name}"
        for dosage, name in pl_columns.items()
    )
    ref_only_struct = (
        f"struct(int(ref.reads) AS dp, {ref_only_pl_fields}, NULL AS call)"
    )
    return (
        derive(
            positions,
            genotype=f"if(size(others) = 0, {ref_only_struct}, {variant_struct})",
            ref_depth="int(ref.reads)",
        )
        .select("*", "genotype.*")
        .drop("genotype", "ref", "others")
        .transform(
            derive,
            gq=f"least({', '.join(pl_columns.values())}, {MAX_GENOTYPE_QUALITY})",
        )
    )


def _top_alt_alleles_sql(ploidy: int) -> str:
    """Return SQL for the highest-depth `others` (at least one) that fit in `MAX_GENOTYPES` along with REF and <NON_REF>."""
    max_alt_alleles = max(max_allele_count(MAX_GENOTYPES, ploidy) - 2, 1)
    ranked = "sort_array(transform(others, other -> struct(-other.reads AS rarity, other AS other)))"
    return f"if(size(others) <= {max_alt_alleles}, others, sort_array(slice({ranked}, 1, {max_alt_alleles}).other))"


def extract_variant_calls(positions: DataFrame, ploidy: int = 2) -> DataFrame:
    """Convert positions with a non-null `call` to VCF records.

    `called` holds the genotype's allele indices, and `observed` holds the alleles in pileup notation.
    """
    deleted_bases = "coalesce(substr(array_max(filter(observed, allele -> startswith(allele, '-'))), 2), '')"
    vcf_alt_alleles = """transform(slice(observed, 2, size(observed)), allele -> CASE left(allele, 1)
        WHEN '<' THEN allele
        WHEN '+' THEN concat(observed[0], substr(allele, 2), deleted)
        WHEN '-' THEN concat(observed[0], substr(deleted, length(allele)))
        ELSE concat(allele, deleted) END)"""
    return derive(
        positions.selectExpr(
            "sample_name",
            "chrom",
            "pos",
            "inline(if(call IS NULL, array(), array(call)))",
        ),
        deleted=deleted_bases,
        called=alleles_at("array_position(pl, 0) - 1", "size(observed)", ploidy),
        ref_allele="concat(observed[0], deleted)",
        alt_alleles=vcf_alt_alleles,
        gt=join_array("called", "/"),
        dp="aggregate(ad, 0, (total, reads) -> total + reads)",
        gq=genotype_quality("pl"),
    ).select(*CALL_COLUMNS, "called", "observed")


def call_genotypes(pileup: Pileup, ploidy: int = 2) -> DataFrame:
    """Return one record per sample and position whose most likely genotype is not homozygous reference."""
    return extract_variant_calls(
        genotype_positions(pileup, ploidy, varying_only=True), ploidy
    )


def find_active_regions(
    calls: DataFrame, genome: Genome, min_size: int = 100, padding: int = 100
) -> DataFrame:
    """Expand each sample's called positions to `min_size`, add padding, and merge the intervals into active regions."""
    half_width = min_size // 2 + padding
    spans = derive(
        genome.with_contig(calls.select("sample_name", "chrom", "pos")),
        start_pos=f"greatest(pos - {half_width}, 0)",
        end_pos=f"least(pos + {half_width}, contig_length)",
    )
    return merge_intervals(spans, ["sample_name", "chrom"]).withColumnRenamed(
        "members", "active_count"
    )
