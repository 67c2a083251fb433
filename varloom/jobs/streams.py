"""Jobs that backfill the streaming tables by replaying a stored table in batches.

Restarting a job with the same `out_dir` resumes it from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from varloom.sources.project import Tables
from varloom.storage import resolve_output_folder
from varloom.streaming import monitors
from varloom.streaming.arrivals import replay_table
from varloom.streaming.pairing import PairingStream


def stream_trim_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim reads as they arrive so mapping can start before the sequencing run ends.

    A pair is emitted as soon as both mates pass trimming. Reads still unmatched at the end of the stream
    are written as unpaired.
    """
    folder = resolve_output_folder(spark, out_dir, "pair-stream")
    stream = PairingStream(spark, folder)
    stream.run(replay_table(Tables(spark, data_dir).reads, f"{folder}/inbox"))
    stream.finish()
    return stream.pairs()


def stream_run_yield(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each sample's daily yield of reads and high-quality bases during a sequencing run.

    Late-arriving reads still count towards their event date, and duplicates are counted once.
    """
    folder = resolve_output_folder(spark, out_dir, "yield-stream")
    return monitors.track_yield(
        replay_table(Tables(spark, data_dir).reads, f"{folder}/inbox"), folder
    )


def stream_mapping_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each sample's mapped, duplicate and unmapped read counts as alignments arrive.

    The report is rewritten after every batch.
    """
    folder = resolve_output_folder(spark, out_dir, "mapping-stream")
    alignments_df = (
        Tables(spark, data_dir).read("alignments").select("sample_name", "flag")
    )
    return monitors.track_mapping(
        replay_table(alignments_df, f"{folder}/inbox"), folder
    )


def stream_marker_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track marker gene depth as alignments arrive, to determine when sequencing can stop.

    Returns one row per sample and marker, omitting markers the sample has no reads on.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "coverage-stream")
    alignments_df = tables.read("alignments").select(
        "sample_name", "flag", "chrom", "pos", "cigar"
    )
    return monitors.track_marker_coverage(
        replay_table(alignments_df, f"{folder}/inbox"), tables.markers, folder
    )


def stream_gvcf_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming gVCF records into the table of each sample's latest calls.

    A record replaces the existing one at its position only if it was called later, regardless of arrival order.
    """
    folder = resolve_output_folder(spark, out_dir, "call-stream")
    latest_calls_df = monitors.track_current_calls(
        replay_table(Tables(spark, data_dir).read("gvcf_records"), f"{folder}/inbox"),
        folder,
    )
    return latest_calls_df.select(
        "sample_name",
        "chrom",
        "pos",
        "record_id",
        "end_pos",
        "ref_allele",
        "alt_alleles",
        "gt",
        "dp",
        "gq",
        "called_at",
    )
