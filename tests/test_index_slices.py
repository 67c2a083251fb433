"""Tests that indexing a longer genome uses more partitions rather than larger ones. Genomes are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from tests.odd_rows import random_bases
from tests.support import create_genome
from varloom.operators.seeds import build_seed_index, seed_table


def test_kmer_partition_size_is_bounded(spark, tmp_path):
    session = spark.newSession()
    rows_per_slice = 20_000
    session.conf.set("spark.varloom.rowsPerSlice", str(rows_per_slice))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    contig = random_bases(random.Random(1), 400_000)
    contig += contig[1000:6000]
    table = seed_table(
        build_seed_index(create_genome(session, c=contig), path=str(tmp_path))
    ).toArrow()
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("words/part-*"))
        < 3 * rows_per_slice
    )
    expected = Counter(contig[start : start + 19] for start in range(len(contig) - 18))
    assert (
        dict(zip(table["kmer"].to_pylist(), table["occurrences"].to_pylist()))
        == expected
    )


def test_kmer_partition_size_is_bounded_when_repeats_exceed_broadcast_limit(
    spark, tmp_path
):
    session = spark.newSession()
    rows_per_slice = 10_000
    session.conf.set("spark.varloom.rowsPerSlice", str(rows_per_slice))
    session.conf.set("spark.varloom.broadcastLimitBytes", "0")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    rng = random.Random(2)
    repeated_kmer = random_bases(rng, 19)
    contig = "".join(random_bases(rng, 5000) + repeated_kmer for _ in range(20))
    index = build_seed_index(create_genome(session, c=contig), path=str(tmp_path))
    partition_sizes = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("words/part-*")
    ]
    assert (
        sum(partition_sizes) == len(contig) - 18
        and max(partition_sizes) < 2 * rows_per_slice
    )
    assert index.families.where("consensus IS NULL").count() == 20
