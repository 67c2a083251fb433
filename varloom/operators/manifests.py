"""Build sample manifests from a file listing (`file_path`, `size_bytes`). Files are never modified."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from varloom.execution import materialize_lookup_table, union_all
from varloom.functions import derive, aliased_columns
from varloom.operators.ordering import with_rank

FASTQ_SUFFIX = ".fastq.gz"


def filter_files(listing: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Return the files directly in `folder` that end in `suffix`, adding `stem`, the file name without the suffix."""
    pattern = rf"\A{re.escape(folder)}/([^/]*){re.escape(suffix)}\z"
    path = col("file_path")
    matching_files = listing.where(path.startswith(f"{folder}/") & path.rlike(pattern))
    return matching_files.withColumn("stem", regexp_extract(path, pattern, 1))


def _select_mate_files(listing: DataFrame, folder: str, mate: int) -> DataFrame:
    files = filter_files(listing, folder, f"_R{mate}{FASTQ_SUFFIX}").where("stem != ''")
    return files.selectExpr(
        "stem AS sample_name",
        f"file_path AS r{mate}_path",
        f"size_bytes AS r{mate}_bytes",
    )


def discover_samples(listing: DataFrame, folder: str = "fastq") -> DataFrame:
    """One sample per `<sample>_R1.fastq.gz`, with its second file and whether that is missing."""
    paired_files = _select_mate_files(listing, folder, 1).join(
        _select_mate_files(listing, folder, 2), "sample_name", "left"
    )
    return paired_files.select(
        "sample_name",
        "r1_path",
        "r2_path",
        *aliased_columns(
            total_bytes="r1_bytes + coalesce(r2_bytes, 0)",
            status="if(r2_path IS NULL, 'missing_mate', 'ok')",
        ),
    )


def plan_fastq_renames(listing: DataFrame, folder: str = "fastq") -> DataFrame:
    """New names for instrument-style files: `A_S1_L001_R1_001.fastq.gz` becomes `A_R1.fastq.gz`.

    The lane is lost, so a rename that another file also claims, or that would replace an existing
    file, has the status 'collision'. Names with fewer than four fields are 'skipped'.
    """
    files = (
        filter_files(listing, folder, FASTQ_SUFFIX)
        .transform(derive, name=f"concat(stem, '{FASTQ_SUFFIX}')")
        .where("NOT startswith(name, '.')")
        .transform(
            derive,
            fields="split(name, '_')",
            new_name=f"concat(fields[0], '_', get(fields, 3), '{FASTQ_SUFFIX}')",
        )
    )
    all_names = union_all(
        files.select("new_name"), files.selectExpr("name AS new_name")
    )
    name_counts = all_names.groupBy("new_name").agg(
        *aliased_columns(claimants="count(*)")
    )
    status = "CASE WHEN new_name IS NULL THEN 'skipped' WHEN claimants > 1 THEN 'collision' ELSE 'rename' END"
    return files.join(
        materialize_lookup_table(name_counts.where("claimants > 1")), "new_name", "left"
    ).select("file_path", "new_name", *aliased_columns(status=status))


def build_sample_map(
    listing: DataFrame, folder: str = "gvcf", fastq_folder: str = "fastq"
) -> DataFrame:
    """Map each sample to its gVCF, numbered by `line_no`; `is_stale` flags samples whose R1 FASTQ no longer exists."""
    gvcfs = (
        filter_files(listing, folder, ".vcf.gz")
        .where("stem != ''")
        .selectExpr("stem AS sample_name", "file_path")
    )
    flagged_gvcfs = gvcfs.join(
        _select_mate_files(listing, fastq_folder, 1), "sample_name", "left"
    ).selectExpr("sample_name", "file_path", "r1_path IS NULL AS is_stale")
    numbered = with_rank(
        flagged_gvcfs, "line_no", [expr("concat(sample_name, '.vcf')")]
    )
    return numbered.select("sample_name", "file_path", "line_no", "is_stale")
