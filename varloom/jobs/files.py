"""Jobs that process a project's file listing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import checkpoint, run_in_parallel
from varloom.operators import manifests
from varloom.operators.alignment_stats import mapping_summary
from varloom.sources.flag_reports import listed_flag_reports, parse_flag_reports
from varloom.sources.project import Tables
from varloom.sources.tsv import write_table
from varloom.storage import resolve_output_folder

_log = logging.getLogger(__name__)


def discover_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer a run's samples from its FASTQ file names.

    Complete samples are written to the manifest. Those missing the second mate file are logged and written as errors.
    """
    samples = checkpoint(
        manifests.discover_samples(Tables(spark, data_dir).read("project_files"))
    )
    incomplete = samples.where("status != 'ok'")
    folder = resolve_output_folder(spark, out_dir, "samples")
    error_count, *_ = run_in_parallel(
        spark,
        incomplete.count,
        lambda: write_table(
            samples.where("status = 'ok'").drop("status"),
            f"{folder}/manifest.tsv",
            ["sample_name"],
        ),
        lambda: write_table(incomplete, f"{folder}/errors.tsv", ["sample_name"]),
    )
    if error_count:
        _log.error(
            "%d samples have no second mate file; they are listed in %s/errors.tsv",
            error_count,
            folder,
        )
    return samples


def fastq_rename_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose sample-based names for files that still have instrument-generated names.

    The new name omits the lane, so two files may map to the same name; such rows have the status
    'collision'. Only the plan is written; no files are renamed.
    """
    plan = checkpoint(
        manifests.plan_fastq_renames(Tables(spark, data_dir).read("project_files"))
    )
    write_table(
        plan,
        f"{resolve_output_folder(spark, out_dir, 'renames')}/rename_plan.tsv",
        ["file_path"],
    )
    return plan


def sample_vcf_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sample-to-gVCF map used as input to a cohort import.

    `is_stale` flags a leftover gVCF whose sample no longer has read files.
    """
    sample_map = manifests.build_sample_map(
        Tables(spark, data_dir).read("project_files")
    )
    path = f"{resolve_output_folder(spark, out_dir, 'sample-map')}/sample_map.tsv"
    write_table(
        sample_map,
        path,
        ["line_no"],
        columns=["sample_name", "file_path"],
        header=False,
    )
    return sample_map


def mapped_reads_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine a folder of per-sample flag reports into one table of mapped, duplicate and unmapped read counts.

    Reports missing any of the counts are listed separately in `unparsed.tsv`.
    """
    reports = checkpoint(
        parse_flag_reports(
            listed_flag_reports(Tables(spark, data_dir).read("project_files"))
        ).drop("file_text")
    )
    summary = mapping_summary(reports.where("is_parsed"))
    folder = resolve_output_folder(spark, out_dir, "mapped-reads")
    run_in_parallel(
        spark,
        lambda: write_table(summary, f"{folder}/mapped_reads.tsv", ["sample_id"]),
        lambda: write_table(
            reports.where("NOT is_parsed").select("file_path"),
            f"{folder}/unparsed.tsv",
            ["file_path"],
        ),
    )
    return summary
