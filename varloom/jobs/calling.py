"""Jobs that call variants per sample and across the cohort."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from varloom.execution import checkpoint, run_in_parallel, save
from varloom.operators import assembly, calling, joint, phasing, site_statistics
from varloom.operators.breakpoints import Breakpoints
from varloom.operators.genome import Genome
from varloom.operators.gvcf import sample_gvcfs, site_confidence
from varloom.operators.joint import JointGenotyping
from varloom.operators.pileup import PagedPileup, Pileup
from varloom.operators.samples import distinct_samples
from varloom.sources.cohort_store import Cohort, CohortStore
from varloom.sources.confidence_table import read_confidence, write_confidence
from varloom.sources.paged_alignments import read_paged, write_paged
from varloom.sources.project import Tables
from varloom.sources.vcf_writer import write_gvcfs, write_vcf
from varloom.storage import VersionStore, resolve_output_folder

# Default cutoff between the initial and incremental records in `update_cohort_calls`.
FIRST_RELEASE = datetime(2024, 5, 1, tzinfo=UTC)


def _build_pileup(spark: SparkSession, data_dir: str) -> Pileup:
    tables = Tables(spark, data_dir)
    return Pileup(tables.read("alignments"), tables.genome, tables.core)


def _compute_site_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    pileup = _build_pileup(spark, data_dir)
    calls = checkpoint(
        calling.call_genotypes(pileup).select("sample_name", "chrom", "pos")
    )
    return site_statistics.site_evidence(calls, pileup)


def _write_call_set(cohort: Cohort, genome: Genome, path: str) -> DataFrame:
    sites = checkpoint(joint.joint_genotype(cohort.cells(), cohort.samples()))
    write_vcf(joint.as_variants(sites), genome, path)
    return sites


def pileup_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's observed alleles at every core position, the evidence used for calling.

    Returns one row per observed base, insertion or deletion, with its read count on each strand.
    """
    return _build_pileup(spark, data_dir).allele_counts()


def call_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call genotypes at the positions where each sample differs from the reference.

    Each call has a diploid genotype, allele depths and the likelihoods of all genotypes.
    """
    return calling.call_genotypes(_build_pileup(spark, data_dir)).select(
        *calling.CALL_COLUMNS
    )


def call_genotypes_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pages_path: str | None = None,
) -> DataFrame:
    """Call genotypes from alignments stored by sample and page, so that repeated runs avoid shuffling reads.

    The paged table is written to `pages` in the output folder, unless `pages_path` points to an existing one.
    Returns the same result as `call_genotypes`.
    """
    tables = Tables(spark, data_dir)
    if not pages_path:
        pages_path = f"{resolve_output_folder(spark, out_dir, 'paged')}/pages"
        write_paged(tables.read("alignments"), pages_path)
    pileup = PagedPileup(read_paged(spark, pages_path), tables.genome, tables.core)
    return calling.call_genotypes(pileup).select(*calling.CALL_COLUMNS)


def find_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sample's junctions from clipped and split reads, with the evidence for and against each.

    A confirmed junction is a long deletion if its `leap` is positive, and a tandem duplication otherwise.
    """
    tables = Tables(spark, data_dir)
    return Breakpoints(
        Pileup(tables.read("clipped_alignments"), tables.genome, tables.core)
    ).junctions()


def active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the active regions around each sample's calls, within which phasing and reassembly run.

    `active_count` is the number of calls in a region.
    """
    pileup = _build_pileup(spark, data_dir)
    return calling.find_active_regions(calling.call_genotypes(pileup), pileup.genome)


def phase_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase nearby heterozygous calls using read pairs that cover both sites.

    Only sites that could be linked to a neighbour are returned.
    """
    pileup = _build_pileup(spark, data_dir)
    return phasing.phase_variants(checkpoint(calling.call_genotypes(pileup)), pileup)


def call_assembled_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call variants from locally reassembled haplotypes rather than from read alignments.

    This finds long indels and dense variant clusters that the pileup misses. Returns one row per sample
    and variant that it carries.
    """
    return assembly.call_assembled_haplotypes(_build_pileup(spark, data_dir))


def site_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artifact indicators at every called site: abnormal depth, low mapping quality and strand bias.

    Strand counts include only the samples that carry a variant at the site.
    """
    return site_statistics.site_annotations(_compute_site_evidence(spark, data_dir))


def rank_sum_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rank-sum tests comparing the reads with and without the variant at every called site.

    A strongly negative score means that the variant's support comes from poorly mapped reads or read ends.
    """
    return site_statistics.rank_sum_annotations(_compute_site_evidence(spark, data_dir))


def call_sample_gvcfs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a gVCF for each sample, so that the cohort can be genotyped without its reads.

    Every core position is covered by either a call's REF allele or a reference confidence block.
    The written calls are phased.
    """
    pileup = _build_pileup(spark, data_dir)
    samples = checkpoint(distinct_samples(Tables(spark, data_dir).read("alignments")))
    records = checkpoint(sample_gvcfs(pileup, samples))
    write_gvcfs(
        records,
        samples,
        pileup.genome,
        f"{resolve_output_folder(spark, out_dir, 'gvcf')}/g.vcf",
    )
    return records.select(
        "sample_name",
        "chrom",
        "pos",
        "end_pos",
        "ref_allele",
        "alt_alleles",
        "gt",
        "ad",
        "dp",
        "min_dp",
        "gq",
        "pl",
    )


def all_sites_confidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the confident-reference, variant, low-confidence and no-coverage samples at every core position.

    This distinguishes absent variants from missing data. Each sample's gVCF is written with one record
    per position. The result is written to the `positions` table, which supports region queries.
    """
    pileup = _build_pileup(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "all-sites")
    samples = checkpoint(distinct_samples(pileup.alignments))
    records = save(
        sample_gvcfs(pileup, samples, confidence="BP_RESOLUTION", folded=True),
        f"{folder}/records",
    )
    run_in_parallel(
        spark,
        lambda: write_gvcfs(records, samples, pileup.genome, f"{folder}/g.vcf"),
        lambda: write_confidence(site_confidence(records), f"{folder}/positions"),
    )
    return read_confidence(spark, f"{folder}/positions")


def import_cohort_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import all samples' gVCF records into a cohort store, joined to the sites where any sample has a variant.

    Returns one row per site and sample with data at that site. If `out_dir` already has a store, the
    records are merged into it.
    """
    tables = Tables(spark, data_dir)
    store = CohortStore(
        spark, f"{resolve_output_folder(spark, out_dir, 'cohort')}/store"
    )
    return (
        store.merge(tables.read("gvcf_records"), tables.core)
        .cells()
        .drop("pgt", "pid", "ps")
    )


def joint_genotype(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Jointly genotype all samples and write the cohort VCF.

    Weak evidence is pooled across samples. Returns one row per confident site, with its calls.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "joint")
    cohort = CohortStore(spark, f"{folder}/store").merge(
        tables.read("gvcf_records"), tables.core
    )
    sites = _write_call_set(cohort, tables.genome, f"{folder}/joint.vcf")
    return sites.withColumn("calls", expr(joint.CALLED_SAMPLES)).drop("genotypes")


def joint_genotype_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: JointGenotyping = JointGenotyping(),
) -> DataFrame:
    """Genotype a cohort that is too large for a VCF, without collecting all samples into a single row.

    Calls are written to the `genotypes` table, one row per confident site and sample with data at that site.
    Returns each confident site's quality and allele counts, which match those of `joint_genotype`.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "joint-sites")
    cohort = CohortStore(spark, f"{folder}/store").merge(
        tables.read("gvcf_records"), tables.core
    )
    blocks = checkpoint(
        joint.genotype_blocks(cohort.cells(), cohort.samples().count(), settings)
    )
    blocks.selectExpr("chrom", "pos", "inline(genotypes)").write.parquet(
        f"{folder}/genotypes"
    )
    return save(joint.merge_blocks(blocks), f"{folder}/sites")


def update_cohort_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = FIRST_RELEASE,
) -> DataFrame:
    """Compare the cohort's call sets before and after merging the records called at or after `since`.

    Both call sets are written, as new versions if the job is rerun on the same folder. Existing samples
    are also genotyped at the new sites. Each `since` value uses a separate store.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "cohort-update")
    store = CohortStore(
        spark, f"{folder}/store-{since.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
    )
    records = tables.read("gvcf_records")
    is_incremental = col("called_at") >= since

    def publish_call_set(cohort: Cohort, name: str) -> DataFrame:
        sites = checkpoint(joint.joint_genotype(cohort.cells(), cohort.samples()))
        call_sets = VersionStore(spark, f"{folder}/{name}")
        call_sets.publish(
            lambda path: write_vcf(joint.as_variants(sites), tables.genome, path)
        )
        return sites

    initial_cohort = store.merge(records.where(~is_incremental), tables.core, number=0)
    old_sites, new_sites = run_in_parallel(
        spark,
        lambda: publish_call_set(initial_cohort, "first.vcf"),
        lambda: publish_call_set(
            store.merge(records.where(is_incremental), tables.core), "updated.vcf"
        ),
    )
    return joint.compare_call_sets(old_sites, new_sites)


def cohort_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population allele frequencies.

    Uses genotype likelihoods rather than hard calls, so a low-coverage sample contributes only as much
    as its reads support.
    """
    return joint.population_frequencies(
        Tables(spark, data_dir).read("cohort_variants", spread=True)
    )
