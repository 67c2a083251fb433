"""Tests for read mapping: seed voting, repeat families and insert size estimation. All data is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tests.naive.common import mean
from tests.odd_rows import random_bases
from varloom.functions.vectorized import coalesce_batches


def mutate_bases(rng, bases, rate):
    return "".join(
        rng.choice("ACGT".replace(base, "")) if rng.random() < rate else base
        for base in bases
    )


def get_alignment_score(row):
    return int(row.aux_tags[0].removeprefix("AS:i:"))


def count_windows(result):
    return result.effort.groupBy().sum("windows").first()[0]


def test_coalesce_batches_preserves_row_order():
    batches = [
        pa.record_batch({"n": np.arange(start, end)})
        for start, end in [(0, 0), (0, 2), (2, 5), (5, 6), (6, 6)]
    ]
    assert [
        batch["n"].to_pylist() for batch in coalesce_batches(iter(batches), 32)
    ] == [[0, 1, 2, 3, 4], [5]]


@pytest.fixture(scope="module")
def libraries():
    """Simulate two full-size paired-end libraries and one with very few pairs.

    In every fifth pair, mate 2 has no exact k-mer match. Some mates fall in a repeat.
    """
    rng = random.Random(5)
    contig = random_bases(rng, 12_000) + "AT" * 150 + random_bases(rng, 12_000)
    pairs = {}
    for sample, mean_insert_size, num_pairs in (
        ("short", 300, 200),
        ("long", 3000, 200),
        ("tiny", 500, 5),
    ):
        for n in range(num_pairs):
            insert_size = round(rng.gauss(mean_insert_size, mean_insert_size / 15))
            start = rng.randrange(len(contig) - insert_size)
            mate2_bases = list(contig[start + insert_size - 100 : start + insert_size])
            mate2_bases[11::12] = mutate_bases(rng, mate2_bases[11::12], n % 5 == 0)
            pairs[sample, f"{n} {start} {insert_size}"] = [
                contig[start : start + 100],
                "".join(mate2_bases),
            ]
    pairs["short", "far"] = pairs["long", "far"] = [contig[100:200], contig[3000:3100]]
    pairs["short", "very long read"] = [contig[1000:6000]]
    return contig, pairs


def test_repeat_families_cover_exactly_the_contigs_with_frequent_kmers(
    finished, project
):
    kmers_by_contig = {
        chrom: [bases[start : start + 19] for start in range(len(bases) - 18)]
        for chrom, bases in project.upper.items()
    }
    distinct_kmers, counts = np.unique(
        [kmer for contig_kmers in kmers_by_contig.values() for kmer in contig_kmers],
        return_counts=True,
    )
    frequent_kmers = {
        kmer for kmer in distinct_kmers[counts > 16] if set(kmer) <= set("ACGT")
    }
    rows = finished("repeat_families").rows
    assert (
        {row.chrom for row in rows}
        == {
            chrom
            for chrom in kmers_by_contig
            if frequent_kmers.intersection(kmers_by_contig[chrom])
        }
        != set()
    )
    assert all(
        row.copies
        == sum(other.contig_copies for other in rows if other.family == row.family)
        for row in rows
    )
