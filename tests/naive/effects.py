"""Brute-force variant effect annotation that labels every position of every transcript."""

from collections import defaultdict
from functools import cache
from itertools import groupby

from tests.naive.common import COMPLEMENT, Row, grouped, alt_allele_fraction
from tests.naive.genome import build_transcripts, translate
from tests.naive.variants import variant_key, normalize_variants, passing_variants

IMPACTS = ["HIGH", "MODERATE", "LOW", "MODIFIER"]
SPLICE_SITES = ("splice_donor_variant", "splice_acceptor_variant")


def positions(spans):
    return [
        pos for span in spans for pos in range(span.start_pos + 1, span.end_pos + 1)
    ]


def laid_out(transcript):
    """Return the transcript with its positions listed in 5' to 3' order and classified by region."""
    step = -1 if transcript.strand == "-" else 1
    exonic = set(positions(transcript.exons))
    tx_positions = list(range(min(exonic), max(exonic) + 1))[::step]
    runs = [list(run) for _, run in groupby(tx_positions, key=exonic.__contains__)]
    exons, introns = runs[::2], runs[1::2]
    coding = (
        positions(transcript.cds)[::step] if transcript.cds_bases is not None else []
    )
    cds_start, cds_end = (
        agg((step * pos for pos in coding), default=None) for agg in (min, max)
    )
    regions = {
        "splice_donor_variant": {pos for intron in introns for pos in intron[:2]},
        "splice_acceptor_variant": {pos for intron in introns for pos in intron[-2:]},
        "cds": set(coding),
        "5_prime_UTR_variant": {
            pos for pos in exonic if coding and step * pos < cds_start
        },
        "3_prime_UTR_variant": {
            pos for pos in exonic if coding and step * pos > cds_end
        },
        "non_coding_transcript_exon_variant": exonic,
        "intron_variant": set(positions([transcript])),
    }
    splice_region = {
        pos
        for i, intron in enumerate(introns)
        for pos in exons[i][-3:] + intron[2:8] + intron[::-1][2:8] + exons[i + 1][:3]
    }
    return Row(
        transcript,
        step=step,
        along=tx_positions,
        exonic=exonic,
        coding=coding,
        regions=regions,
        near=splice_region,
    )


@cache
def annotate_regions(data):
    transcripts = grouped(map(laid_out, build_transcripts(data)), "chrom")
    rows = []
    for chrom, pos, ref, alt in {
        variant_key(row)
        for row in normalize_variants(data)
        if row.variant_type != "SYMBOLIC"
    }:
        span = range(
            pos + (len(ref) != len(alt) and ref[0] == alt[0] and len(ref) > 1),
            pos + len(ref),
        )
        variant = Row(chrom=chrom, pos=pos, ref_allele=ref, alt_allele=alt, span=span)
        annotations = []
        for t in transcripts[chrom]:
            distance = max(t.start_pos + 1 - span[-1], span[0] - t.end_pos, 0)
            if distance <= 5000:
                flank_region = (
                    "upstream_gene_variant"
                    if (span[0] <= t.start_pos) == (t.step == 1)
                    else "downstream_gene_variant"
                )
                region = next(
                    (
                        name
                        for name, members in t.regions.items()
                        if members.intersection(span)
                    ),
                    flank_region,
                )
                annotations.append(
                    Row(
                        t | variant,
                        region=region,
                        distance=distance,
                        near_splice=bool(t.near.intersection(span)),
                    )
                )
        null_fields = dict.fromkeys(("distance", "gene_id", "gene_name", "cds_bases"))
        rows += annotations or [
            Row(
                variant | null_fields,
                transcript_id="",
                region="intergenic_region",
                near_splice=False,
            )
        ]
    return rows


def orient_to_strand(row, bases):
    return bases.translate(COMPLEMENT) if row.strand == "-" else bases


def coding_effect(row):
    cds_offsets = [i for i, pos in enumerate(row.coding) if pos in row["span"]]
    row = Row(
        row,
        cds_pos=cds_offsets[0] + 1,
        aa_pos=cds_offsets[0] // 3 + 1,
        ref_aa=None,
        alt_aa=None,
    )
    if length_diff := len(row.alt_allele) - len(row.ref_allele):
        if length_diff % 3:
            return Row(row, annotation="frameshift_variant", impact="HIGH")
        return Row(
            row,
            annotation="inframe_insertion" if length_diff > 0 else "inframe_deletion",
            impact="MODERATE",
        )
    alt_cds = list(row.cds_bases)
    for offset in cds_offsets:
        alt_cds[offset] = orient_to_strand(
            row, row.alt_allele[row.coding[offset] - row.pos]
        )
    alt_cds = "".join(alt_cds)
    codons = sorted({offset // 3 for offset in cds_offsets})
    ref_aa, alt_aa = (
        "".join(translate(cds[3 * i : 3 * i + 3]) for i in codons)
        for cds in (row.cds_bases, alt_cds)
    )
    consequences = {
        ("start_lost", "HIGH"): row.cds_bases[:3] == "ATG" != alt_cds[:3],
        ("stop_gained", "HIGH"): any(a != "*" == b for a, b in zip(ref_aa, alt_aa)),
        ("stop_lost", "HIGH"): any(a == "*" != b for a, b in zip(ref_aa, alt_aa)),
        ("missense_variant", "MODERATE"): ref_aa != alt_aa,
        ("synonymous_variant", "LOW"): True,
    }
    annotation, impact = next(
        consequence for consequence, applies in consequences.items() if applies
    )
    return Row(row, annotation=annotation, impact=impact, ref_aa=ref_aa, alt_aa=alt_aa)


def annotate_coding_effects(data):
    return [coding_effect(row) for row in annotate_regions(data) if row.region == "cds"]


def hgvs_positions(transcript):
    """Map each exonic and intronic position of a coding transcript to its HGVS coordinate."""
    coords = {pos: str(i) for i, pos in reversed(list(enumerate(transcript.coding, 1)))}
    utr5 = [
        pos
        for pos in transcript.along
        if pos in transcript.regions["5_prime_UTR_variant"]
    ]
    coords |= {pos: f"-{i}" for i, pos in enumerate(reversed(utr5), 1)}
    utr3 = [
        pos
        for pos in transcript.along
        if pos in transcript.exonic and pos not in coords
    ]
    coords |= {pos: f"*{i}" for i, pos in enumerate(utr3, 1)}
    for is_exon, run in groupby(transcript.along, key=transcript.exonic.__contains__):
        intron = [] if is_exon else list(run)
        for i, pos in enumerate(intron):
            prev_end = coords[intron[0] - transcript.step]
            next_start = coords[intron[-1] + transcript.step]
            coords.setdefault(
                pos,
                (
                    f"{prev_end}+{i + 1}"
                    if i + 1 <= len(intron) - i
                    else f"{next_start}-{len(intron) - i}"
                ),
            )
    return coords


def hgvs_snp_names(data):
    snps = (
        r
        for r in annotate_regions(data)
        if len(r.ref_allele) == len(r.alt_allele) == 1 and r.cds_bases is not None
    )
    for rows in grouped(snps, "transcript_id").values():
        coords, tx_positions = hgvs_positions(rows[0]), set(rows[0].along)
        for row in (row for row in rows if row.pos in tx_positions):
            effect = coding_effect(row) if row.region == "cds" else Row(ref_aa=None)
            yield Row(
                row,
                hgvs_c=f"c.{coords[row.pos]}{orient_to_strand(row, row.ref_allele)}>{orient_to_strand(row, row.alt_allele)}",
                hgvs_p=(
                    f"p.{effect.ref_aa}{effect.aa_pos}{effect.alt_aa}"
                    if effect.ref_aa
                    else None
                ),
            )


@cache
def effects(data):
    effects_by_variant = defaultdict(list)
    for row in annotate_regions(data):
        impact = "HIGH" if row.region in SPLICE_SITES else "MODIFIER"
        row = (
            coding_effect(row)
            if row.region == "cds"
            else Row(row, annotation=row.region, impact=impact)
        )
        if row.near_splice and row.region not in SPLICE_SITES:
            row.update(
                annotation=row.annotation + "&splice_region_variant",
                impact=row.impact.replace("MODIFIER", "LOW"),
            )
        effects_by_variant[variant_key(row)].append(row)
    return {
        variant: sorted(
            variant_effects,
            key=lambda e: (IMPACTS.index(e.impact), e.distance, e.transcript_id),
        )
        for variant, variant_effects in effects_by_variant.items()
    }


def annotate_variants(data):
    return [
        Row(
            effects(data)[variant_key(row)][0] | row,
            effect_count=len(effects(data)[variant_key(row)]),
        )
        for row in passing_variants(data)
    ]


def gene_impact_summary(data):
    max_impact = defaultdict(dict)
    carriers = defaultdict(set)
    for row in passing_variants(data):
        for effect in effects(data)[variant_key(row)]:
            if (
                effect.distance == 0
                and max_impact[effect.gene_id].setdefault(
                    variant_key(row), effect.impact
                )
                == "HIGH"
            ):
                carriers[effect.gene_id].update(
                    g.sample_name for g in row.genotypes if "1" in (g.gt or "")
                )
    for gene in {transcript.gene_id for transcript in build_transcripts(data)}:
        counts = {
            f"{impact.lower()}_count": list(max_impact[gene].values()).count(impact)
            for impact in IMPACTS
        }
        yield Row(counts, gene_id=gene, high_carriers=len(carriers[gene]))


def variants_to_frequencies(data):
    for row in annotate_variants(data):
        for g in row.genotypes:
            if g.ad and None not in g.ad and alt_allele_fraction(*g.ad):
                yield Row(
                    row | g,
                    ref_depth=g.ad[0],
                    alt_depth=g.ad[1],
                    alt_allele_freq=alt_allele_fraction(*g.ad),
                )


def translate_with_variants(data, transcript, variants):
    cds_bases = []
    for span in transcript.cds:
        bases = list(data.upper[transcript.chrom][span["start_pos"] : span["end_pos"]])
        for variant in reversed(variants):
            offset = variant.pos - 1 - span["start_pos"]
            if (
                0 <= offset
                and variant.pos - 1 + len(variant.ref_allele) <= span["end_pos"]
            ):
                bases[offset : offset + len(variant.ref_allele)] = variant.alt_allele
        cds_bases += bases
    spliced = "".join(cds_bases)
    return translate(
        spliced.translate(COMPLEMENT)[::-1] if transcript.strand == "-" else spliced
    ).split("*")[0]


def cohort_protein_forms(data):
    depths = {
        (r.record_id, g["sample_name"]): g["ad"] or []
        for r in data.cohort_variants
        for g in r.genotypes
    }
    sorted_variants = sorted(
        passing_variants(data), key=lambda row: (row.pos, row.record_id, row.alt_index)
    )
    by_contig = grouped(sorted_variants, "chrom")
    for transcript in (
        row for row in build_transcripts(data) if row.cds_bases is not None
    ):
        cds_variants = [
            row
            for row in by_contig[transcript.chrom]
            if any(
                span["start_pos"] < row.pos <= span["end_pos"] - len(row.ref_allele) + 1
                for span in transcript.cds
            )
            and data.upper[row.chrom].startswith(row.ref_allele, row.pos - 1)
        ]
        by_protein = defaultdict(list)
        for sample in sorted(
            g["sample_name"] for g in data.cohort_variants[0].genotypes
        ):
            if all(any(depths[row.record_id, sample]) for row in cds_variants):
                selected = []
                for row in cds_variants:
                    (ad,) = (g.ad for g in row.genotypes if g.sample_name == sample)
                    no_overlap = not selected or row.pos >= selected[-1].pos + len(
                        selected[-1].ref_allele
                    )
                    if (
                        no_overlap
                        and None not in ad
                        and (alt_allele_fraction(*ad) or 0) > 0.5
                    ):
                        selected.append(row)
                by_protein[translate_with_variants(data, transcript, selected)].append(
                    sample
                )
        for protein, samples in by_protein.items():
            frequency = len(samples) / sum(map(len, by_protein.values()))
            ref_protein = translate_with_variants(data, transcript, [])
            yield Row(
                transcript,
                protein=protein,
                samples=samples,
                share=frequency,
                is_reference=protein == ref_protein,
            )
