"""Jobs that repair, sort, filter, export and deduplicate alignments."""

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import checkpoint, run_in_parallel
from varloom.operators import alignments, duplicates
from varloom.operators.optical import optical_clusters
from varloom.plans.calling import write_marked
from varloom.sources.lines import scan_text
from varloom.sources.project import Tables
from varloom.sources.sam import parse_sam, read_alignments, write_alignments, write_sam
from varloom.sources.tsv import write_table
from varloom.storage import resolve_output_folder

_PLACEMENT_COLUMNS = ["aln_id", "sample_name", "read_name", "flag", "chrom", "pos"]


def fix_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each alignment's mate fields from its mate's record.

    Aligners and filters can leave these fields stale. Rows without a mate are returned unchanged.
    """
    fixed = alignments.fix_mates(Tables(spark, data_dir).read("alignments"))
    return fixed.select(
        "aln_id",
        "flag",
        "mate_chrom",
        "mate_pos",
        "tlen",
        "mate_score",
        "mate_cigar",
        "mate_mapq",
    )


def clean_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix two kinds of invalid values that cause downstream tools to reject alignments.

    Bases aligned past a contig's end are soft-clipped, and the mapping quality of unmapped reads is reset.
    """
    tables = Tables(spark, data_dir)
    return alignments.clean_alignments(tables.read("alignments"), tables.genome).select(
        "aln_id", "mapq", "cigar", "was_changed"
    )


def sort_by_coordinate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sample's alignments in coordinate order to support region queries.

    Returns each row's rank in that order.
    """
    tables = Tables(spark, data_dir)
    alignments_df = tables.read("alignments")
    ranked, _ = run_in_parallel(
        spark,
        lambda: alignments.rank_by_coordinate(
            alignments_df.select("aln_id", "sample_name", "chrom", "pos", "flag"),
            tables.genome,
        ),
        lambda: write_alignments(
            alignments_df,
            tables.genome,
            f"{resolve_output_folder(spark, out_dir, 'sorted')}/alignments",
        ),
    )
    return ranked.drop("flag")


def restrict_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alignments that overlap the core regions.

    `overlap_bases` is the number of core positions each alignment spans.
    """
    tables = Tables(spark, data_dir)
    return alignments.filter_overlapping_alignments(
        tables.read("alignments"), tables.core
    )


def export_sam(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sample's alignments as SAM, for tools that cannot read Parquet.

    The result is parsed back from the written files, so it reflects what those tools would read.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir, 'sam')}/alignments.sam"
    write_sam(tables.read("alignments"), tables.genome, path)
    return parse_sam(scan_text(spark, path)).selectExpr(
        "sample_name",
        "line_text",
        "chrom",
        "pos",
        "mate_chrom",
        "mate_pos",
        "size(aux_tags) AS tag_count",
    )


def mark_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag duplicate read pairs so that variant calling counts each molecule once.

    The pair with the best base qualities stays unflagged. Optical duplicates are dropped. The remaining
    alignments are written sorted, along with the duplicate metrics.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "marked")
    write_marked(tables.read("alignments"), tables.genome, folder)
    return read_alignments(spark, f"{folder}/alignments").select(*_PLACEMENT_COLUMNS)


def remove_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicate read pairs instead of flagging them.

    The first pair in file order is kept. The remaining alignments are written sorted, with each mate's
    CIGAR and mapping quality as tags.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, out_dir, 'deduplicated')}/alignments"
    write_alignments(
        duplicates.remove_duplicates(tables.read("alignments")), tables.genome, path
    )
    return read_alignments(spark, path).selectExpr(
        *_PLACEMENT_COLUMNS,
        f"{alignments.tag_value('MC:Z')} AS mate_cigar",
        f"int({alignments.tag_value('MQ:i')}) AS mate_mapq",
    )


def optical_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group optical duplicates, which arise when the sequencer reads one cluster several times.

    Returns one row per cluster member, along with the member that is kept.
    """
    templates = checkpoint(
        duplicates.templates(Tables(spark, data_dir).read("alignments"))
    )
    return optical_clusters(checkpoint(duplicates.duplicate_sets(templates)))


def duplicate_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each library's duplication metrics and estimated library size.

    A library size close to the number of observed pairs means that more sequencing would add little.
    """
    metrics = checkpoint(
        duplicates.Duplicates(Tables(spark, data_dir).read("alignments")).metrics()
    )
    write_table(
        metrics,
        f"{resolve_output_folder(spark, out_dir, 'duplicates')}/metrics.tsv",
        [],
        files=metrics.select("sample_name"),
    )
    return metrics
