"""Jobs that predict the effects of variants on transcripts and generate their HGVS names."""

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import checkpoint, run_in_parallel, save
from varloom.jobs import genome
from varloom.operators import annotation, cohort_reports, effects, hgvs, protein_forms
from varloom.operators.filtering import INDEL_RULES, hard_filter, select_passing
from varloom.operators.normalization import VARIANT_KEYS, normalize_variants
from varloom.plans.filtering import labelled_cohort, normalized_cohort
from varloom.plans.variants import ROW_KEYS
from varloom.sources.project import Tables
from varloom.sources.vcf_writer import write_vcf
from varloom.storage import resolve_output_folder

_EFFECT_KEY = [*VARIANT_KEYS, "transcript_id"]


def _load_variants_and_transcripts(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return run_in_parallel(
        spark,
        lambda: checkpoint(
            normalized_cohort(Tables(spark, data_dir)).select(
                *VARIANT_KEYS, "variant_type"
            )
        ),
        lambda: checkpoint(genome.build_transcripts(spark, data_dir)),
    )


def annotate_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every variant with its region in each nearby transcript.

    A variant with no transcript within 5,000 bases has one intergenic row.
    """
    return effects.annotate_regions(
        *_load_variants_and_transcripts(spark, data_dir)
    ).select(*_EFFECT_KEY, "region", "distance", "near_splice")


def annotate_coding_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each coding variant with its protein consequence and impact.

    Each variant is evaluated independently, even if another falls in the same codon.
    """
    coding = effects.annotate_regions(
        *_load_variants_and_transcripts(spark, data_dir)
    ).where("region = 'cds'")
    return effects.annotate_effects(coding).selectExpr(
        *_EFFECT_KEY,
        "coding_effect AS annotation",
        "coding_impact AS impact",
        "cds_pos",
        "aa_pos",
        "ref_aa",
        "alt_aa",
    )


def hgvs_snp_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate HGVS names for SNPs in coding transcripts, such as c.227A>C and p.K76T."""
    variant_regions = effects.annotate_regions(
        *_load_variants_and_transcripts(spark, data_dir)
    )
    return hgvs.name_coding_snps(effects.annotate_effects(variant_regions)).select(
        *_EFFECT_KEY, "hgvs_c", "hgvs_p"
    )


def hgvs_indel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate HGVS names for indels and MNPs in transcripts, such as c.13_15del and p.Q5del.

    Per the HGVS 3' rule, a variant in a repeat is shifted to its most 3' position in the transcript.
    `hgvs_p` is null outside the coding sequence.
    """
    variants, transcripts = _load_variants_and_transcripts(spark, data_dir)
    indels_and_mnps = variants.where("variant_type IN ('INDEL', 'MNP')")
    annotated = annotation.named_effects(
        indels_and_mnps,
        transcripts,
        Tables(spark, data_dir).genome,
        annotation.Annotation(flank=0),
    )
    return annotated.where("gene_id IS NOT NULL").select(
        *_EFFECT_KEY, "annotation", "hgvs_c", "hgvs_p"
    )


def annotate_variants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transcripts_path: str | None = None,
) -> DataFrame:
    """Write the passing variants as a VCF with all their effects on nearby transcripts.

    Returns each variant's most severe effect. The transcript table is written to the output
    folder, unless `transcripts_path` points to an existing one.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "annotated")

    def load_or_build_transcripts() -> DataFrame:
        if transcripts_path:
            return spark.read.parquet(transcripts_path)
        return save(genome.build_transcripts(spark, data_dir), f"{folder}/transcripts")

    passing, transcripts = run_in_parallel(
        spark,
        lambda: checkpoint(select_passing(labelled_cohort(tables, spread=True))),
        load_or_build_transcripts,
    )
    annotated = checkpoint(
        annotation.annotate_variants(passing, transcripts, tables.genome)
    )
    write_vcf(annotated, tables.genome, f"{folder}/annotated.vcf")
    return annotated.select(
        *ROW_KEYS,
        *VARIANT_KEYS,
        "annotation",
        "impact",
        "transcript_id",
        "gene_id",
        "gene_name",
        "effect_count",
    )


def gene_impact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the passing variants per gene, with their impact and the number of affected samples.

    Every gene has a row. A variant counts once per gene, using its most severe effect on any transcript.
    """
    labelled, transcripts = run_in_parallel(
        spark,
        lambda: labelled_cohort(Tables(spark, data_dir), spread=True),
        lambda: checkpoint(genome.build_transcripts(spark, data_dir)),
    )
    return cohort_reports.gene_impact_summary(select_passing(labelled), transcripts)


def cohort_protein_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transcript's distinct protein forms in the cohort, and the samples that carry each form.

    All of a sample's dominant passing variants are applied together, producing the combined forms used
    for drug resistance typing. A sample without coverage at any of a transcript's variants is excluded.
    """
    tables = Tables(spark, data_dir)
    cohort = protein_forms.with_untyped_samples(
        tables.read("cohort_variants", spread=True)
    )
    normalized, transcripts = run_in_parallel(
        spark,
        lambda: normalize_variants(cohort, tables.genome),
        lambda: genome.build_transcripts(spark, data_dir),
    )
    passing = select_passing(hard_filter(normalized, INDEL_RULES, INDEL_RULES))
    return protein_forms.compute_protein_forms(
        passing, transcripts, tables.read("cohort_variants")
    )
