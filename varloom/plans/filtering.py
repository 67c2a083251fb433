"""Workflows that run normalization, hard filtering and soft filtering and write their outputs."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from varloom.execution import checkpoint, run_in_parallel, save
from varloom.operators.filtering import INDEL_RULES, hard_filter
from varloom.operators.genome import Genome
from varloom.operators.mixtures import Mixture
from varloom.operators.multiallelics import find_conflicting_records, join_multiallelics
from varloom.operators.normalization import (
    NormalizationSettings,
    drop_monomorphic,
    left_align_records,
    normalize_variants,
    set_variant_id,
)
from varloom.operators.recalibration import (
    MODES,
    Model,
    Recalibration,
    Scaling,
    apply_mode,
    score_variants,
    train_models,
    tranches,
    with_features,
)
from varloom.sources.lines import quarantine
from varloom.sources.project import Tables
from varloom.sources.tsv import write_table
from varloom.sources.vcf_writer import write_vcf, write_vcf_subsets
from varloom.storage import Folder

_log = logging.getLogger(__name__)

_IS_PASS = "filters = 'PASS'"


def normalized_cohort(project: Tables, spread: bool = False) -> DataFrame:
    """Read and normalize the project's jointly called variants."""
    return normalize_variants(project.read("cohort_variants", spread), project.genome)


def labelled_cohort(project: Tables, spread: bool = False) -> DataFrame:
    """Label the normalized cohort with the default hard filters, which use the indel thresholds for SNPs too."""
    return hard_filter(normalized_cohort(project, spread), INDEL_RULES, INDEL_RULES)


def write_ref_warnings(mismatches: DataFrame, path: str) -> None:
    """Write one warning row per record whose REF differs from the reference genome, and log the count."""
    if count := save(mismatches, path).count():
        _log.warning(
            "%d records have a REF that differs from the genome; they are listed in %s",
            count,
            path,
        )


def write_normalized(normalized: DataFrame, genome: Genome, output_dir: str) -> None:
    """Write the normalized VCF and the REF mismatch warnings."""
    mismatches = (
        normalized.where("NOT ref_ok")
        .select("record_id", "chrom", "pos", "ref_allele")
        .distinct()
    )
    run_in_parallel(
        normalized.sparkSession,
        lambda: write_vcf(normalized, genome, f"{output_dir}/normalized.vcf"),
        lambda: write_ref_warnings(mismatches, f"{output_dir}/ref_warnings"),
    )


def write_joined_sites(
    variants: DataFrame,
    genome: Genome,
    output_dir: str,
    settings: NormalizationSettings = NormalizationSettings(),
    ploidy: int = 2,
) -> DataFrame:
    """Normalize variants into one record per site, write them as a table and as a VCF, and return them.

    REF mismatches, conflicting records and sites with `unplaced` allele copies are written as separate outputs.
    """
    aligned = checkpoint(left_align_records(variants, genome))
    joined = checkpoint(join_multiallelics(aligned, ploidy))
    sites = save(
        set_variant_id(
            drop_monomorphic(joined, settings.site_filter), settings.id_pattern
        ),
        f"{output_dir}/sites",
    )
    mismatches = aligned.where("NOT ref_ok").select(
        "record_id", "chrom", "pos", "ref_allele"
    )
    run_in_parallel(
        variants.sparkSession,
        lambda: write_vcf(sites, genome, f"{output_dir}/joined.vcf"),
        lambda: write_ref_warnings(mismatches, f"{output_dir}/ref_warnings"),
        lambda: write_join_warnings(aligned, joined, output_dir),
    )
    return sites


def write_join_warnings(
    variants: DataFrame, joined: DataFrame, output_dir: str
) -> None:
    """Quarantine records that conflict with their site's REF, and report sites where a sample's alternates exceed its ploidy."""
    quarantine(find_conflicting_records(variants, joined), f"{output_dir}/quarantine")
    excess_allele_sites = joined.where("unplaced > 0").select(
        "chrom", "pos", "ref_allele", "alt_alleles", "unplaced"
    )
    if count := save(excess_allele_sites, f"{output_dir}/unplaced").count():
        _log.warning(
            "At %d sites a sample has more alternates than copies; see %s/unplaced",
            count,
            output_dir,
        )


def write_hard_filtered(labelled: DataFrame, genome: Genome, path: str) -> None:
    """Write four VCFs: labelled SNPs, labelled indels, all labelled variants, and passing variants."""
    subsets = {
        "snps": "variant_type = 'SNP'",
        "indels": "variant_type = 'INDEL'",
        "merged": "true",
        "pass": _IS_PASS,
    }
    write_vcf_subsets(labelled, genome, path, subsets)


def write_models(
    normalized: DataFrame, known_sites: DataFrame, path: str, settings: Recalibration
) -> None:
    """Fit a model per mode and write `<mode>.json` with the model or the reason it could not be fitted."""
    models, training_counts = train_models(
        with_features(normalized, known_sites, settings), settings
    )
    for mode in MODES:
        report = {
            "annotations": settings.shape(mode).annotations,
            "training_rows": training_counts[mode],
        }
        if mode in models:
            report |= {
                "status": "fitted",
                "farthest_fitted": settings.farthest_fitted,
                **asdict(models[mode]),
            }
            if not (
                models[mode].positive.converged and models[mode].negative.converged
            ):
                _log.warning(
                    "The %s model was still improving after %d passes",
                    mode,
                    settings.max_passes,
                )
        else:
            report |= {"status": "too_few_training_rows"}
            _log.warning(
                "No %s model: only %d training rows", mode, training_counts[mode]
            )
        Folder(normalized.sparkSession, path).write_json(f"{mode}.json", report)


def score_with_models(
    normalized: DataFrame, known_sites: DataFrame, path: str, settings: Recalibration
) -> DataFrame:
    """Score variants with the models saved by `write_models`, which may have been trained on another cohort."""
    models = {}
    for mode in MODES:
        report = Folder(normalized.sparkSession, path).read_json(f"{mode}.json")
        if report["annotations"] != list(settings.shape(mode).annotations):
            raise ValueError(
                f"The models in {path} were fitted on {report['annotations']}"
            )
        if report["status"] == "fitted":
            mixtures = Mixture(**report["positive"]), Mixture(**report["negative"])
            models[mode] = Model(Scaling(**report["scaling"]), *mixtures)
    return score_variants(
        with_features(normalized, known_sites, settings), models, settings
    )


def write_scores(scored: DataFrame, path: str) -> DataFrame:
    """Write the scores of all non-symbolic variants to a separate table and return it."""
    columns = [
        "record_id",
        "alt_index",
        "chrom",
        "pos",
        "ref_allele",
        "alt_allele",
        "recal_mode",
        "is_training",
        "vqslod",
    ]
    return save(scored.select(*columns).where("recal_mode IS NOT NULL"), path)


def write_tranches(scored: DataFrame, path: str) -> DataFrame:
    """Write one table of tranches per mode, and return their rows."""
    tranche_rows = checkpoint(tranches(scored))
    write_table(
        tranche_rows,
        path,
        ["known_count", "tranche"],
        files=tranche_rows.select("recal_mode").distinct(),
    )
    return tranche_rows


def soft_filter(
    scored: DataFrame, settings: Recalibration = Recalibration()
) -> DataFrame:
    """Label indels and then SNPs by score. Unscored rows pass unless they already have a filter label."""
    return apply_mode(apply_mode(scored, "INDEL", settings), "SNP", settings).fillna(
        "PASS", ["filters"]
    )


def write_soft_filtered(
    scored: DataFrame,
    genome: Genome,
    output_dir: str,
    settings: Recalibration = Recalibration(),
) -> None:
    """Write scores, tranches, the VCF after indel filtering, and VCFs of all and passing variants after SNP filtering."""
    run_in_parallel(
        scored.sparkSession,
        lambda: write_scores(scored, f"{output_dir}/scores"),
        lambda: write_tranches(scored, f"{output_dir}/tranches.tsv"),
        lambda: write_vcf(
            apply_mode(scored, "INDEL", settings),
            genome,
            f"{output_dir}/indels_labelled.vcf",
        ),
        lambda: write_vcf_subsets(
            soft_filter(scored, settings),
            genome,
            f"{output_dir}/labelled.vcf",
            {"all": "true", "pass": _IS_PASS},
        ),
    )
