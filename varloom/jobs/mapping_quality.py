"""Jobs that report on the quality and coverage of alignments."""

from pyspark.sql import DataFrame, SparkSession

from varloom.operators import alignment_stats, coverage, insert_sizes
from varloom.operators.samples import distinct_samples
from varloom.plans.mapping_reports import write_mapping_reports, write_read_lengths
from varloom.sources.project import Tables
from varloom.storage import resolve_output_folder


def mapping_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all alignment reports for each sample: contigs, flags, depth, insert sizes and error rates.

    Returns one row of key metrics per sample.
    """
    tables = Tables(spark, data_dir)
    return write_mapping_reports(
        tables.read("alignments"),
        tables.genome,
        resolve_output_folder(spark, out_dir, "mapping-reports"),
    )


def contig_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads per sample and contig.

    Contigs without reads get zero counts, and reads without a known contig are counted under '*'.
    """
    tables = Tables(spark, data_dir)
    return alignment_stats.contig_stats(tables.read("alignments"), tables.genome)


def flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's alignments by SAM flag category.

    Returns two rows per sample: one for reads that passed the instrument's quality control and one for
    reads that failed it.
    """
    return alignment_stats.flag_stats(Tables(spark, data_dir).read("alignments"))


def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's mapped, duplicate and unmapped reads directly from its alignments.

    Returns the same metrics as `mapped_reads_stats` without requiring previously written flag reports.
    """
    return alignment_stats.mapping_summary(flag_stats(spark, data_dir))


def alignment_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how well each sample's reads align to the reference genome.

    Returns separate rows for read 1, read 2 and both combined. Also writes read length histograms.
    """
    tables = Tables(spark, data_dir)
    write_read_lengths(
        tables.read("alignments"),
        f"{resolve_output_folder(spark, out_dir, 'alignment-summary')}/read_lengths.tsv",
    )
    return alignment_stats.alignment_summary(
        tables.read("alignments", spread=True), tables.genome
    )


def read_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's reads by length, for read 1, read 2 and both combined.

    A large number of short reads suggests short fragments or heavy trimming.
    """
    return alignment_stats.read_length_histogram(
        Tables(spark, data_dir).read("alignments")
    )


def insert_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insert size distribution of each library.

    Pairs are counted per orientation. Orientations that are rare within a sample are excluded.
    """
    return insert_sizes.insert_size_histogram(
        Tables(spark, data_dir).read("alignments")
    )


def insert_size_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each library's insert sizes.

    Chimeric pairs produce extreme outliers, so the mean and deviation exclude sizes far above the median.
    """
    return insert_sizes.insert_size_metrics(insert_size_histogram(spark, data_dir))


def depth_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's read depth at every covered position.

    Duplicate, secondary and QC-failed alignments are excluded, as are deleted bases.
    """
    return coverage.depth_per_position(
        coverage.depth_runs(Tables(spark, data_dir).read("alignments"))
    )


def core_depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sample's covered core positions by depth to assess coverage uniformity."""
    tables = Tables(spark, data_dir)
    return coverage.depth_histogram(
        coverage.depth_runs(tables.read("alignments")), tables.core
    )


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six depth percentiles per sample as a quick check before variant calling.

    Only covered core positions are included. The values come from the depth histogram, so they are exact.
    """
    return coverage.depth_quantiles(core_depth_histogram(spark, data_dir))


def marker_gene_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report marker gene coverage, to show whether a sample has enough depth to rule out a mutation.

    Returns one row per sample and marker, with depth statistics and breadth of coverage at 1x, 5x and 10x.
    """
    tables = Tables(spark, data_dir)
    alignments_df = tables.read("alignments")
    return coverage.marker_coverage(
        coverage.depth_runs(alignments_df),
        tables.markers,
        distinct_samples(alignments_df),
    )
