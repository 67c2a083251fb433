"""Tests for numerical helper functions, using hand-computed cases and extreme values."""

import random

import pytest
from tests.naive.alignments import operations
from tests.naive.common import alt_allele_fraction
from tests.support import create_df, collect_rows
from varloom.functions.genotypes import alt_thousandths
from varloom.functions.sequence import to_three_letter_codes


def test_allele_fractions_round_half_to_even(spark):
    depths = [(ref, alt) for ref in range(170) for alt in range(170)] + [
        (1999, 1),
        (10**18 - 1, 10**18 - 1),
    ]
    fractions_df = create_df(spark, "ref bigint, alt bigint", depths).selectExpr(
        "*", f"{alt_thousandths('ref', 'alt')} / 1000 AS share"
    )
    assert all(
        row.share == alt_allele_fraction(row.ref, row.alt)
        for row in collect_rows(fractions_df)
    )


def best_local_score(read, window, band_width):
    scores = {}
    for i in range(1, len(read) + 1):
        for j in range(i, min(i + band_width, len(window) + 1)):
            gap_scores = [
                scores.get(cell, 0) - 6 - gap
                for gap in range(1, band_width)
                for cell in ((i - gap, j), (i, j - gap))
            ]
            scores[i, j] = max(
                0,
                scores.get((i - 1, j - 1), 0)
                + (1 if read[i - 1] == window[j - 1] != "N" else -4),
                *gap_scores,
            )
    return max(scores.values(), default=0)


def test_converts_amino_acids_to_three_letter_codes(spark):
    hgvs_df = create_df(spark, "name string", [("p.K76T",), ("p.Q3Gfs*2",), (None,)])
    assert [
        row[0] for row in hgvs_df.selectExpr(to_three_letter_codes("name")).collect()
    ] == ["p.Lys76Thr", "p.Gln3Glyfs*2", None]
