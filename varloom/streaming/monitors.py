"""Streaming tables that are updated incrementally from reads, alignments and calls.

Each function runs its query with `run_stream` and returns a snapshot of the resulting table.
"""

from pyspark.sql import DataFrame

from varloom.execution import materialize_lookup_table
from varloom.functions import flags, aliased_columns
from varloom.functions.flags import has, has_none
from varloom.functions.quality import count_at_least
from varloom.operators.cohort import RECENCY, RECORD_KEY, current_records
from varloom.operators.coverage import marker_totals
from varloom.operators.reads import IS_VALID, READ_KEYS
from varloom.sources.tsv import write_table
from varloom.storage import VersionStore
from varloom.streaming.arrivals import run_stream
from varloom.streaming.upserts import UpsertTable


def track_yield(
    reads: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Count reads, bases and Q30 bases per sample and UTC day, dropping duplicates however late they arrive."""
    read_metrics = reads.select(
        *READ_KEYS,
        *aliased_columns(
            run_day="date_from_unix_date(cast(floor(unix_seconds(sequenced_at) / 86400) AS int))",
            size=f"CASE WHEN {IS_VALID} THEN length(bases) END",
            q30=count_at_least("quals", 30),
        ),
    )
    daily_totals = (
        read_metrics.dropDuplicates(READ_KEYS)
        .groupBy("sample_name", "run_day")
        .agg(
            *aliased_columns(
                valid_reads="count(size)",
                invalid_reads="count_if(size IS NULL)",
                base_count="sum(coalesce(size, 0))",
                q30_bases="sum(if(size IS NULL, 0, q30))",
            )
        )
    )
    table = UpsertTable(
        reads.sparkSession, f"{folder}/yield", ["sample_name", "run_day"]
    )
    run_stream(daily_totals, folder, table.upsert, interval, large_state=True)
    return table.read(daily_totals.schema)


def track_mapping(
    alignments: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Count mapped, duplicate and unmapped QC-passed reads per sample, and write a TSV report after each batch."""
    passes_qc = has_none(flags.QC_FAIL)
    totals = alignments.groupBy(*aliased_columns(sample_id="sample_name")).agg(
        *aliased_columns(
            reads_mapped_total=f"count_if({passes_qc} AND {has_none(flags.UNMAPPED)})",
            reads_mapped_duplicates=f"count_if({passes_qc} AND {has(flags.DUPLICATE)})",
            reads_mapped_unmapped=f"count_if({passes_qc} AND {has(flags.UNMAPPED)})",
        )
    )
    table = UpsertTable(alignments.sparkSession, f"{folder}/totals", ["sample_id"])
    report_store = VersionStore(alignments.sparkSession, f"{folder}/mapped_reads.tsv")

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        table.upsert(updated_totals, batch_id)
        report_store.publish(
            lambda path: write_table(table.read(totals.schema), path, ["sample_id"]),
            batch_id,
        )

    run_stream(totals, folder, process_batch, interval)
    return table.read(totals.schema)


def track_marker_coverage(
    alignments: DataFrame, markers: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Track read count, aligned bases and mean depth per sample and covered marker."""
    totals = marker_totals(
        alignments,
        materialize_lookup_table(
            markers.select("line_id", "chrom", "start_pos", "end_pos")
        ),
    )
    table = UpsertTable(
        alignments.sparkSession, f"{folder}/coverage", ["sample_name", "line_id"]
    )
    run_stream(totals, folder, table.upsert, interval)
    return table.read(totals.schema)


def track_current_calls(
    records: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Track the latest gVCF record per sample and position. The table deduplicates, so the query is stateless."""
    table = UpsertTable(
        records.sparkSession, f"{folder}/calls", RECORD_KEY, precedence=RECENCY
    )
    run_stream(
        records,
        folder,
        lambda batch, batch_id: table.upsert(current_records(batch), batch_id),
        interval,
    )
    return table.read(records.schema)
