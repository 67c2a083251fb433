"""Tests that local reassembly recovers simulated variants that appear in alignments only as soft-clipped reads."""

import random
from os.path import commonprefix

from tests.naive.calling import call_genotypes
from tests.naive.common import Data, Row, mean
from tests.naive.variants import variant_key, respelled
from tests.odd_rows import random_bases
from tests.support import create_df, create_genome, collect_rows
from varloom.operators.assembly import call_assembled_haplotypes
from varloom.operators.pileup import Pileup
from varloom.schemas import ALIGNMENTS_SCHEMA


def clipped_reads(contig, variants, name, align_copies=False):
    """Yield reads from one haplotype, each aligned by its longest ungapped segment with the rest soft-clipped."""
    haplotype = [(pos, base) for pos, base in enumerate(contig, 1)]
    for pos, ref, alt in sorted(variants, reverse=True):
        haplotype[pos - 1 : pos - 1 + len(ref)] = [
            (pos if n == 0 else None, base) for n, base in enumerate(alt)
        ]
        if align_copies:
            for n, base in enumerate(commonprefix([alt[:0:-1], contig[:pos][::-1]])):
                haplotype[pos + len(alt) - 2 - n] = pos - n, base
    for start in range(0, len(haplotype) - 100, 7):
        read = haplotype[start : start + 100]
        diagonals = [pos - n for n, (pos, _) in enumerate(read) if pos]
        diagonal = max(diagonals, key=diagonals.count)
        aligned_offsets = [n for n, (pos, _) in enumerate(read) if pos == diagonal + n]
        cigar = "".join(
            f"{length}{op}"
            for length, op in (
                (aligned_offsets[0], "S"),
                (len(aligned_offsets), "M"),
                (99 - aligned_offsets[-1], "S"),
            )
            if length
        )
        yield {
            "read_name": f"{name}{start}",
            "pos": diagonal + aligned_offsets[0],
            "cigar": cigar,
            "bases": "".join(base for _, base in read),
        }


def assemble_and_call(spark, contig, reads):
    common_fields = {
        "sample_name": "s",
        "flag": 0,
        "chrom": "c",
        "mapq": 60,
        "quals": "F" * 100,
    }
    core_regions_df = create_df(
        spark, "chrom string, start_pos bigint, end_pos bigint", [("c", 0, len(contig))]
    )
    pileup = Pileup(
        create_df(spark, ALIGNMENTS_SCHEMA, [read | common_fields for read in reads]),
        create_genome(spark, c=contig),
        core_regions_df,
    )
    return collect_rows(call_assembled_haplotypes(pileup))


def test_tandem_duplication_depth_includes_all_junction_reads(spark):
    contig = random_bases(random.Random(5), 1000)
    reads = list(
        clipped_reads(contig, [(500, contig[499], contig[499] + contig[420:500])], "a")
    )
    junction_read_count = sum(
        contig[495:500] + contig[420:425] in read["bases"] for read in reads
    )
    (call,) = assemble_and_call(spark, contig, reads)
    assert len(call.alt_allele) - len(call.ref_allele) == 80
    assert call.ad[0] == 0 and call.ad[1] >= junction_read_count > 10


def test_recovers_long_indels_and_clustered_snps(spark):
    rng = random.Random(11)
    contig = random_bases(rng, 5400)

    def make_snp_at(pos):
        return pos, contig[pos - 1], "CGTA"["ACGT".index(contig[pos - 1])]

    truth_genotypes = {
        (400, contig[399], contig[399] + random_bases(rng, 45)): "0/1",
        (900, contig[899:960], contig[899]): "1/1",
        **dict.fromkeys(map(make_snp_at, (1400, 1403, 1404, 1411)), "0/1"),
        make_snp_at(1800): "1/1",
        (1806, contig[1805:1809], contig[1805]): "0/1",
        (2600, contig[2599:2850], contig[2599]): "1/1",
        (3600, contig[3599:4000], contig[3599]): "1/1",
        make_snp_at(4800): "0/1",
    }
    second_alt_snp = 4800, contig[4799], "GTAC"["ACGT".index(contig[4799])]
    haplotype_b = [
        second_alt_snp,
        *(variant for variant in truth_genotypes if truth_genotypes[variant] == "1/1"),
    ]
    reads = [
        *clipped_reads(contig, truth_genotypes, "a"),
        *clipped_reads(contig, haplotype_b, "b"),
    ]
    truth_genotypes[second_alt_snp] = "0/1"
    data = Data("", contigs={"c": contig})
    expected = {
        variant_key(
            respelled(data, Row(chrom="c", pos=pos, ref_allele=ref, alt_allele=alt))
        ): gt
        for (pos, ref, alt), gt in truth_genotypes.items()
    }
    rows = assemble_and_call(spark, contig, reads)
    assert {variant_key(row): row.gt for row in rows} == expected
    assert [row.ad[0] for row in rows if row.pos == 4800] == [0, 0]


def left_align_variant(contig, variant):
    pos, ref, alt = variant
    return variant_key(
        respelled(
            Data("", contigs={"c": contig}),
            Row(chrom="c", pos=pos, ref_allele=ref, alt_allele=alt),
        )
    )


def make_snp(contig, pos):
    return pos, contig[pos - 1], "CGTA"["ACGT".index(contig[pos - 1])]


def test_calls_deletion_near_high_coverage_locus(spark):
    contig = random_bases(random.Random(21), 1000)
    deletion = 500, contig[499:560], contig[499]
    reads = [read for name in "ab" for read in clipped_reads(contig, [deletion], name)]
    high_coverage_reads = [
        {"read_name": f"deep{n}", "pos": 371, "cigar": "100M", "bases": contig[370:470]}
        for n in range(20_000)
    ]
    calls = {
        variant_key(row): row.gt
        for row in assemble_and_call(spark, contig, reads + high_coverage_reads)
    }
    assert calls == {left_align_variant(contig, deletion): "1/1"}


def test_calls_all_haplotypes_that_diverge_and_reconverge(spark):
    rng = random.Random(22)
    contig = random_bases(rng, 1800)
    inserted_bases = random_bases(rng, 45)

    def make_insertion(pos, *mismatch_positions):
        bases = "".join(
            make_snp(inserted_bases, n)[2] if n in mismatch_positions else b
            for n, b in enumerate(inserted_bases, 1)
        )
        return pos, contig[pos - 1], contig[pos - 1] + bases

    hom_variants = [make_snp(contig, 1400), make_snp(contig, 1408)]
    het_variants_a = [make_insertion(400), make_insertion(900)]
    het_variants_b = [make_insertion(400, 22), make_insertion(900, 8, 38)]
    het_variants_a.append(make_snp(contig, 1404))
    reads = [
        *clipped_reads(contig, het_variants_a + hom_variants, "a"),
        *clipped_reads(contig, het_variants_b + hom_variants, "b"),
    ]
    for read in reads:
        left_flank = 1400 - read["pos"]
        right_flank = read["pos"] + 99 - 1408
        if left_flank < 100 and right_flank < 100:
            read["cigar"] = (
                f"{left_flank}M{100 - left_flank}S"
                if left_flank > right_flank
                else f"{100 - right_flank}S{right_flank}M"
            )
            read["pos"] = read["pos"] if left_flank > right_flank else 1409
    expected = {
        left_align_variant(contig, variant): "1/1" if variant in hom_variants else "0/1"
        for variant in het_variants_a + het_variants_b + hom_variants
    }
    assert {
        variant_key(row): row.gt for row in assemble_and_call(spark, contig, reads)
    } == expected


def test_calls_duplications_and_deletions_of_any_length(spark):
    rng = random.Random(23)
    contig = random_bases(rng, 24_000)

    def make_duplication(end, length, spacer=""):
        return (
            end,
            contig[end - 1],
            contig[end - 1] + spacer + contig[end - length : end],
        )

    def make_deletion(start, length):
        return start, contig[start - 1 : start + length], contig[start - 1]

    hom_variants = [
        make_duplication(800, 250),
        make_deletion(2000, 2500),
        make_duplication(9000, 3000),
        make_duplication(21_000, 130),
    ]
    het_variants = [
        make_duplication(10_500, 250),
        make_deletion(12_000, 7000),
        make_duplication(23_000, 600, "GATTACA"),
    ]
    reads = list(
        clipped_reads(contig, hom_variants + het_variants, "a", align_copies=True)
    )
    reads += clipped_reads(contig, hom_variants, "b", align_copies=True)
    expected = {
        left_align_variant(contig, variant): "1/1" if variant in hom_variants else "0/1"
        for variant in hom_variants + het_variants
    }
    assert {
        variant_key(row): row.gt for row in assemble_and_call(spark, contig, reads)
    } == expected


def apply_events(window, events):
    for offset, ref, alt in reversed(events):
        assert window.startswith(ref, offset)
        window = window[:offset] + alt + window[offset + len(ref) :]
    return window


def test_confirms_high_confidence_pileup_snps(finished, project):
    rows = finished("call_assembled_haplotypes").rows
    assembled_genotypes = {(row.sample_name, *variant_key(row)): row.gt for row in rows}
    assert len(assembled_genotypes) == len(rows)
    for row in rows:
        assert row.pos in project.core[row.chrom] and project.upper[
            row.chrom
        ].startswith(row.ref_allele, row.pos - 1)
        assert 2 <= row.haplotype_count <= 128 and row.pl[0] > 0 == min(row.pl)
    confident_snps = [
        c
        for c in call_genotypes(project)
        if c.gq >= 20
        and len(c.alt_alleles) == 2
        and len(c.ref_allele + c.alt_alleles[0]) == 2
    ]
    assert (
        mean(
            assembled_genotypes.get(
                (c.sample_name, c.chrom, c.pos, c.ref_allele, c.alt_alleles[0])
            )
            == c.gt
            for c in confident_snps
            if c.chrom != "odd_main"
        )
        >= 0.9
    )
