"""Tests for empty inputs and for the code paths that handle large or skewed data, forced on small datasets."""

import re

import pyarrow.parquet as pq
import pytest

from tests.naive import alignments, calling, effects, genome, mapping_quality, studies
from tests.support import assert_same_rows, create_df, create_genome, without_broadcasts
from varloom import execution
from varloom.jobs.catalog import JOBS
from varloom.operators.alignments import fix_mates
from varloom.operators.calling import CALL_COLUMNS, call_genotypes
from varloom.operators.pileup import PagedPileup
from varloom.operators.samples import cross_join_samples
from varloom.sources.paged_alignments import read_paged, write_paged
from varloom.sources.project import Tables


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session that simulates large data: no broadcasts, no partition coalescing, and tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.varloom.broadcastLimitBytes", "0")
    session.conf.set("spark.varloom.rowsPerSlice", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "brute_force",
    [
        genome.read_fasta,
        genome.prepare_reference,
        alignments.sort_by_coordinate,
        alignments.mark_duplicates,
        mapping_quality.alignment_summary,
        calling.site_annotations,
        effects.hgvs_snp_names,
        studies.recalibration_tranches,
    ],
    ids=lambda function: function.__name__,
)
def test_shuffle_and_salted_joins_match_brute_force(strained, project, brute_force):
    assert_same_rows(
        JOBS[brute_force.__name__](strained, project.folder), brute_force(project)
    )


def test_fetch_windows_distributes_skewed_page_across_partitions(strained):
    contig = "acgtTTGAC" * 700
    spans = [
        (-9, -2),
        (-5, 7),
        (2040, 2060),
        (2047, 5000),
        (6290, 6400),
        (7000, 7010),
        *[(100, 150)] * 300,
    ]
    schema = "n int, chrom string, start_pos bigint, end_pos bigint"
    spans_df = create_df(
        strained, schema, [(n, "c", *span) for n, span in enumerate(spans)]
    )
    windows_df = create_genome(strained, c=contig).fetch_windows(
        spans_df, ("start_pos", "end_pos"), "n"
    )
    actual = sorted(
        windows_df.selectExpr("n", "window", "spark_partition_id() AS part").collect()
    )
    assert [row.window for row in actual] == [
        ("N" * 9 + contig.upper())[start + 9 : end + 9] for start, end in spans
    ]
    assert len({row.part for row in actual[-300:]}) == 5


def test_lookup_table_is_broadcast_only_within_size_limit(spark, capsys):
    session = spark.newSession()
    df = session.range(1000).selectExpr("id", "array(repeat('x', 100)) AS payload")
    assert "BroadcastHashJoin" in get_query_plan(
        session.range(10).join(execution.materialize_lookup_table(df), "id"), capsys
    )
    session.conf.set("spark.varloom.broadcastLimitBytes", "100000")
    assert "Broadcast" not in get_query_plan(
        session.range(10).join(execution.materialize_lookup_table(df), "id"), capsys
    )


def test_cross_join_samples_distributes_rows_without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.varloom.broadcastLimitBytes", "0")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    joined_df = cross_join_samples(
        session.range(1000), session.range(20).selectExpr("string(id) AS sample_name")
    )
    rows = joined_df.selectExpr("id", "sample_name", "spark_partition_id()").collect()
    assert (
        len({row[:2] for row in rows}) == len(rows) == 20_000
        and len({row[2] for row in rows}) >= 60
    )


def test_pileup_shuffles_once_and_prunes_unused_columns(spark, project, capsys):
    plan = get_query_plan(JOBS["pileup_alleles"](spark, project.folder), capsys)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "aux_tags" not in plan
        and "read_name" not in plan
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_genotyping_paged_alignments_does_not_shuffle_reads(
    spark, project, tmp_path, capsys, broadcasts
):
    write_paged(
        Tables(spark, project.folder).read("alignments"),
        str(tmp_path),
        buckets=5,
        slice_rows=40,
    )
    tables = Tables(
        spark.newSession() if broadcasts else without_broadcasts(spark), project.folder
    )
    pages_df = read_paged(tables.spark, str(tmp_path))
    assert pages_df.where("slice > 0").count()
    calls_df = call_genotypes(PagedPileup(pages_df, tables.genome, tables.core)).select(
        *CALL_COLUMNS
    )
    calls_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", plan := capsys.readouterr().out)
    assert (
        "Bucketed: true" in plan
        and exchanges
        and not [columns for columns in exchanges if "quals" in columns]
    )
    assert_same_rows(calls_df, calling.call_genotypes(project))


def test_fix_mates_with_scores_reuses_existing_partitioning(spark, project, capsys):
    scored_df = (
        Tables(spark, project.folder)
        .read("alignments")
        .selectExpr("*", "length(quals) AS score")
    )
    fixed_df = fix_mates(scored_df.repartition("read_name"), score="score")
    assert get_query_plan(fixed_df, capsys).count("Exchange hashpartitioning") == 1
