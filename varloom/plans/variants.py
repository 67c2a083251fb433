"""Pipeline stages that transform a jointly called cohort into annotated tables."""

from pyspark.sql import DataFrame

from varloom.execution import checkpoint, run_in_parallel
from varloom.functions import aliased_columns
from varloom.operators.annotation import annotate_variants
from varloom.operators.filtering import hard_filter, select_passing, count_variants
from varloom.operators.genome import Genome, contig_order
from varloom.operators.normalization import normalize_variants
from varloom.operators.ref_check import check_ref, enforce_ref
from varloom.operators.tables import sample_frequencies, variants_to_wide
from varloom.operators.transcripts import build_transcripts
from varloom.plans.filtering import (
    score_with_models,
    soft_filter,
    write_hard_filtered,
    write_joined_sites,
    write_models,
    write_normalized,
    write_soft_filtered,
)
from varloom.plans.settings import RunSettings
from varloom.plans.stages import Output, StagedRun
from varloom.schemas import VARIANTS_SCHEMA
from varloom.sources.gff import parse_gff
from varloom.sources.project import Project
from varloom.sources.tsv import write_table
from varloom.sources.variant_tables import write_long_table, write_wide_table
from varloom.sources.vcf_writer import write_vcf

ROW_KEYS = ["record_id", "alt_index"]
FREQUENCY_COLUMNS = [
    "sample_name",
    "chrom",
    "pos",
    "ref_allele",
    "alt_allele",
    "variant_type",
    "annotation",
    "impact",
    "gene_id",
    "gt",
    "ref_depth",
    "alt_depth",
    "alt_allele_freq",
]


def write_result_tables(annotated: DataFrame, genome: Genome, output_dir: str) -> None:
    """Write the wide table in contig order and the long table by sample and position."""
    columns = [
        "chrom",
        "pos",
        "ref_allele",
        "alt_text",
        "variant_type",
        "ann_fields",
        "sample_names",
        "sample_cells",
    ]
    wide_table = checkpoint(variants_to_wide(annotated).select(*ROW_KEYS, *columns))
    header = wide_table.agg(*aliased_columns(sample_names="first(sample_names)"))
    sort_keys = [*contig_order(), "pos", *ROW_KEYS]
    run_in_parallel(
        annotated.sparkSession,
        lambda: write_wide_table(
            genome.with_contig(wide_table), header, f"{output_dir}/wide.tsv", sort_keys
        ),
        lambda: write_long_table(
            wide_table, f"{output_dir}/long.tsv", ["chrom", *ROW_KEYS]
        ),
    )


def build_variant_stages(
    run: StagedRun, cohort: Output, project: Project, settings: RunSettings
) -> dict[str, Output]:
    """Build the variant stages and their VCF and table exports.

    Return the outputs of 'normalize', 'label', 'pass', 'annotate' and 'long', keyed by stage name.
    """

    def load_transcripts() -> DataFrame:
        return build_transcripts(parse_gff(project.gff_lines), project.genome)

    def apply_ref_check() -> DataFrame:
        if settings.ref_check == "warn":
            return cohort.rows
        return checkpoint(
            enforce_ref(
                check_ref(cohort.rows, project.genome),
                settings.ref_check,
                settings.ploidy,
            )
        )

    def join_sites(path: str) -> None:
        write_joined_sites(
            apply_ref_check(),
            project.genome,
            path,
            settings.normalization,
            settings.ploidy,
        )

    def normalize() -> DataFrame:
        """Normalize to one row per alternate allele, even for joined sites, since filters and effects are per allele."""
        variants = (
            run.spark.read.schema(VARIANTS_SCHEMA).parquet(f"{source.path}/sites")
            if should_join_sites
            else apply_ref_check()
        )
        return normalize_variants(
            variants, project.genome, settings.normalization, settings.ploidy
        )

    def annotate() -> DataFrame:
        return annotate_variants(
            passing.rows, transcripts.rows, project.genome, settings.annotation
        )

    def build_long_table() -> DataFrame:
        return sample_frequencies(annotated.rows).select(*ROW_KEYS, *FREQUENCY_COLUMNS)

    genome = run.source(project.path("genome"))
    gff = run.source(project.path("gff_lines"))
    transcripts_future = run.alongside(
        run.table, "transcripts", load_transcripts, [genome, gff]
    )
    should_join_sites = settings.normalization.join_sites
    stage_settings = [settings.ref_check, settings.normalization, settings.ploidy]
    source = (
        run.stage("joined", join_sites, [cohort, genome], stage_settings)
        if should_join_sites
        else cohort
    )
    normalized = run.table("normalize", normalize, [source, genome], stage_settings)
    run.export(
        "normalized",
        lambda path: write_normalized(normalized.rows, project.genome, path),
        [normalized],
    )

    label_variants = (
        _label_by_rules if settings.filtering == "hard" else _label_by_scores
    )
    labelled = label_variants(run, normalized, project, settings)
    run.export(
        "variant_counts.tsv",
        lambda path: write_table(count_variants(labelled.rows), path, []),
        [labelled],
    )
    passing = run.table("pass", lambda: select_passing(labelled.rows), [labelled])

    transcripts = transcripts_future.result()
    annotated = run.table(
        "annotate", annotate, [passing, transcripts], settings.annotation
    )
    run.export(
        "annotated.vcf",
        lambda path: write_vcf(annotated.rows, project.genome, path),
        [annotated],
    )
    run.export(
        "tables",
        lambda path: write_result_tables(annotated.rows, project.genome, path),
        [annotated],
    )
    long_table = run.table("long", build_long_table, [annotated])
    return {
        "normalize": normalized,
        "label": labelled,
        "pass": passing,
        "annotate": annotated,
        "long": long_table,
    }


def _label_by_rules(
    run: StagedRun, normalized: Output, project: Project, settings: RunSettings
) -> Output:
    rules = [settings.snp_rules, settings.indel_rules]
    labelled = run.table(
        "label", lambda: hard_filter(normalized.rows, *rules), [normalized], rules
    )
    run.export(
        "hard_filtered.vcf",
        lambda path: write_hard_filtered(labelled.rows, project.genome, path),
        [labelled],
    )
    return labelled


def _label_by_scores(
    run: StagedRun, normalized: Output, project: Project, settings: RunSettings
) -> Output:
    def train(path: str) -> None:
        write_models(normalized.rows, project.known_sites, path, recal_settings)

    def score() -> DataFrame:
        return score_with_models(
            normalized.rows, project.known_sites, models.path, recal_settings
        )

    recal_settings = settings.recalibration
    known_sites = run.source(project.path("known_sites"))
    models = run.stage("models", train, [normalized, known_sites], recal_settings)
    scored = run.table("score", score, [models])
    run.export(
        "soft_filtered",
        lambda path: write_soft_filtered(
            scored.rows, project.genome, path, recal_settings
        ),
        [scored],
    )
    return run.table(
        "label", lambda: soft_filter(scored.rows, recal_settings), [scored]
    )
