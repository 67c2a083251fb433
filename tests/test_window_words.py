"""Tests for each k-mer counting strategy in reassembly windows, using synthetic windows and reads."""

import random
from collections import Counter

from tests.odd_rows import random_bases
from tests.support import create_df, collect_rows
from varloom.operators.assembly import AssemblySettings, _find_supported_kmers

WINDOW_SCHEMA = "own_start long, leap long, sample_name string, chrom string"
SETTINGS = AssemblySettings(min_support_percent=20)


def expected_kmers(window, reads, k):
    depth, kmer_counts = Counter(), {}
    for start, bases, copies in reads:
        for pos in range(max(start, 0), min(start + len(bases), len(window)) - k + 1):
            depth[pos] += copies
            kmer_counts.setdefault(bases[pos - start : pos - start + k], Counter())[
                pos
            ] += copies
    novel = {
        kmer: counts
        for kmer, counts in kmer_counts.items()
        if kmer not in window and set(kmer) <= set("ACGT")
    }
    return sorted(
        (kmer, counts.total())
        for kmer, counts in novel.items()
        if counts.total() >= max(2, min(map(depth.get, counts)) / 5)
    )


def test_low_depth_windows_skip_kmer_shuffle_and_match_high_depth_path(spark, capsys):
    rng, windows, reads = random.Random(1), {}, {}
    for window_id, read_count in enumerate((1, 30, 60, 400)):
        haplotype = random_bases(rng, 100) + "AT" * 20 + random_bases(rng, 100)
        windows[window_id], reads[window_id] = haplotype[20:70] + haplotype[73:220], []
        for start in (rng.randrange(200) for _ in range(read_count)):
            bases = "".join(
                rng.choice("ACGTN") if rng.random() < 0.02 else b
                for b in haplotype[start : start + 60]
            )
            reads[window_id].append((start - 20, bases, rng.randint(1, 3)))
    expected = {
        (n, k): expected_kmers(windows[n], reads[n], k)
        for n in windows
        for k in (11, 26)
    }
    rows = [
        (n, 0, "s", "c", 5, start + 5, bases, copies)
        for n in reads
        for start, bases, copies in reads[n]
    ]
    for rows_per_slice in (1_000_000, 5000):
        session = spark.newSession()
        session.conf.set("spark.varloom.rowsPerSlice", str(rows_per_slice))
        kmers_df = _find_supported_kmers(
            create_df(
                session,
                f"{WINDOW_SCHEMA}, clipped_left long, offset long, bases string, copies long",
                rows,
            ),
            create_df(
                session,
                f"{WINDOW_SCHEMA}, window string",
                [(n, 0, "s", "c", seq) for n, seq in windows.items()],
            ),
            SETTINGS,
        )
        kmers_df.explain()
        assert ("Generate" in capsys.readouterr().out) == (rows_per_slice == 5000)
        kmer_rows = collect_rows(
            kmers_df.selectExpr("own_start", "word_size", "words.word", "words.support")
        )
        actual = {
            (row.own_start, row.word_size): list(zip(row.word, row.support))
            for row in kmer_rows
        }
        assert actual == {key: kmers for key, kmers in expected.items() if kmers}
