"""Brute-force reference implementations of pileup, genotype calling, phasing, gVCF calling and joint genotyping."""

import math
import statistics
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime
from functools import cache
from itertools import groupby, pairwise

import numpy as np

from tests.naive.alignments import aligned_bases, is_mapped, mark_duplicates, operations
from tests.naive.common import Data, Row, genotypes_of, grouped, mean, pl_at, ratio

Observation = namedtuple(
    "Observation", "allele quality is_reverse mapq end_distance read_name"
)


@cache
def observations(data):
    pileups = defaultdict(list)
    for row in data.alignments:
        if (
            not is_mapped(row)
            or row.flag & (256 | 512 | 1024 | 2048)
            or row.mapq < 20
            or None in (row.bases, row.quals)
        ):
            continue
        read = row.bases.upper()
        contig = data.upper.get(row.chrom, "")
        ops = [*operations(row.cigar), (0, "")]
        for pos, read_offset, op_index, op_offset in aligned_bases(row):
            quality = ord(row.quals[read_offset]) - 33
            if (
                pos > len(contig)
                or pos not in data.core[row.chrom]
                or quality < 10
                or not {read[read_offset], contig[pos - 1]} <= set("ACGT")
            ):
                continue
            length, next_op = (
                ops[op_index + 1] if op_offset + 1 == ops[op_index][0] else (0, "")
            )
            allele = {
                "I": "+" + read[read_offset + 1 : read_offset + 1 + length],
                "D": "-" + contig[pos : pos + length],
            }.get(next_op, read[read_offset])
            end_distance = min(read_offset, len(read) - 1 - read_offset)
            observation = Observation(
                allele,
                quality if quality >= 18 else 6,
                bool(row.flag & 16),
                row.mapq,
                end_distance,
                row.read_name,
            )
            pileups[row.sample_name, row.chrom, pos].append(observation)
    return dict(pileups)


def pileup_alleles(data):
    for (sample, chrom, pos), pileup in observations(data).items():
        for allele in {o.allele for o in pileup}:
            allele_obs = [o for o in pileup if o.allele == allele]
            yield Row(
                sample_name=sample,
                chrom=chrom,
                pos=pos,
                allele=allele,
                ref_base=data.upper[chrom][pos - 1],
                forward_count=sum(not o.is_reverse for o in allele_obs),
                reverse_count=sum(o.is_reverse for o in allele_obs),
                quality_sum=sum(o.quality for o in allele_obs),
            )


def genotype(base, pileup, ploidy):
    alt_counts = Counter(sorted(o.allele for o in pileup if o.allele != base))
    alleles = [
        base,
        *sorted(dict(alt_counts.most_common(9 if ploidy == 4 else None))),
        "<NON_REF>",
    ]
    pileup = [o for o in pileup if o.allele in alleles]
    counts = Counter((o.allele, 10 ** (-o.quality / 10)) for o in pileup)
    raw_pl = [
        sum(
            -10
            * n
            * math.log10(
                mean(
                    1 - error_prob if alleles[a] == allele else error_prob / 3
                    for a in gt
                )
            )
            for (allele, error_prob), n in counts.items()
        )
        for gt in genotypes_of(len(alleles), ploidy)
    ]
    pl = [math.floor(value - min(raw_pl) + 0.5) for value in raw_pl]
    called_gt = genotypes_of(len(alleles), ploidy)[pl.index(0)]
    ref = base + max(
        (allele[1:] for allele in alleles if allele[0] == "-"), key=len, default=""
    )
    vcf_alts = [
        {"+": base + a[1:] + ref[1:], "-": base + ref[len(a) :], "<": a}.get(
            a[0], a + ref[1:]
        )
        for a in alleles[1:]
    ]
    return Row(
        ref_allele=ref,
        alt_alleles=vcf_alts,
        gt="/".join(map(str, called_gt)),
        ad=[sum(o.allele == allele for o in pileup) for allele in alleles],
        dp=len(pileup),
        gq=min(sorted(pl)[1], 99),
        pl=pl,
        alleles=alleles,
        called=called_gt,
    )


@cache
def genotyped(data):
    return {
        (sample, chrom, pos): Row(
            genotype(data.upper[chrom][pos - 1], pileup, data.ploidy),
            sample_name=sample,
            chrom=chrom,
            pos=pos,
        )
        for (sample, chrom, pos), pileup in sorted(observations(data).items())
    }


def call_genotypes(data):
    return [call for call in genotyped(data).values() if any(call.called)]


def active_regions(data):
    regions = []
    for call in call_genotypes(data):
        start = max(call.pos - 150, 0)
        end = min(call.pos + 150, len(data.contigs[call.chrom]))
        last = regions[-1] if regions else None
        if (
            not last
            or (last.sample_name, last.chrom) != (call.sample_name, call.chrom)
            or last.end_pos < start
        ):
            regions.append(last := Row(call, start_pos=start, calls=[]))
        last.calls.append(call)
        last.update(end_pos=end, active_count=len(last.calls))
    return regions


def phase_variants(data):
    def assign_reads_to_alleles(call):
        by_read = defaultdict(set)
        for o in observations(data)[call.sample_name, call.chrom, call.pos]:
            by_read[o.read_name].add(o.allele)
        return {
            name: i
            for name in by_read
            for i in (0, 1)
            if by_read[name] == {call.alleles[call.called[i]]}
        }

    for region in active_regions(data):
        hets = [call for call in region.calls if call.called[0] < call.called[1]]
        phase_sets = [[(site, False)] for site in hets[:1]]
        for prev_site, site in pairwise(hets):
            left, right = assign_reads_to_alleles(prev_site), assign_reads_to_alleles(
                site
            )
            net_cis_support = sum(
                1 if left[name] == right[name] else -1
                for name in left.keys() & right.keys()
            )
            if net_cis_support:
                phase_sets[-1].append(
                    (site, phase_sets[-1][-1][1] != (net_cis_support < 0))
                )
            else:
                phase_sets.append([(site, False)])
        for phase_set in (phase_set for phase_set in phase_sets if len(phase_set) > 1):
            first = phase_set[0][0]
            pid = f"{first.pos}_{first.ref_allele}_{first.alt_alleles[first.called[1] - 1]}"
            for site, flipped in phase_set:
                yield Row(
                    site,
                    pgt="{}|{}".format(*site.called[:: -1 if flipped else 1]),
                    pid=pid,
                    ps=first.pos,
                )


def called_sites(data):
    """Yield (site, reference base, observations from all samples, observations from carriers) per called site."""
    samples = {row.sample_name for row in data.alignments}
    for (chrom, pos), calls in grouped(call_genotypes(data), "chrom", "pos").items():
        all_obs = [
            o
            for sample in samples
            for o in observations(data).get((sample, chrom, pos), [])
        ]
        carrier_obs = [
            o
            for call in calls
            for o in observations(data)[call.sample_name, chrom, pos]
        ]
        yield Row(chrom=chrom, pos=pos), data.upper[chrom][
            pos - 1
        ], all_obs, carrier_obs


def fisher_strand(a, b, c, d):
    weights = [
        math.comb(a + b, x) * math.comb(c + d, a + c - x) for x in range(a + c + 1)
    ]
    tail_weight = sum(
        weight for weight in weights if weight * 10**7 <= weights[a] * (10**7 + 1)
    )
    return 10 * (math.log10(sum(weights)) - math.log10(tail_weight))


def site_annotations(data):
    for site, ref_base, all_obs, carrier_obs in called_sites(data):
        strand_counts = [
            sum(
                (o.allele != ref_base, o.is_reverse) == (is_alt, is_reverse)
                for o in carrier_obs
            )
            for is_alt in (0, 1)
            for is_reverse in (0, 1)
        ]
        a, b, c, d = (count + 1 for count in strand_counts)
        sor = (
            math.log(a * d / (b * c) + b * c / (a * d))
            + math.log(min(a, b) / max(a, b))
            - math.log(min(c, d) / max(c, d))
        )
        yield Row(
            site
            | dict(
                zip(
                    ("ref_forward", "ref_reverse", "alt_forward", "alt_reverse"),
                    strand_counts,
                )
            ),
            dp=len(all_obs),
            mq=math.sqrt(mean(o.mapq**2 for o in all_obs)),
            fs=round(fisher_strand(*strand_counts), 3),
            sor=round(sor, 3),
        )


def rank_sum(refs, alts):
    pooled = sorted(refs + alts)
    n = len(refs) + len(alts)
    ties = Counter(pooled)
    if not refs or not alts or len(ties) == 1:
        return None
    ranks = {
        value: pooled.index(value) + (count + 1) / 2 for value, count in ties.items()
    }
    variance = (
        len(refs)
        * len(alts)
        / 12
        * (n + 1 - sum(t**3 - t for t in ties.values()) / (n * (n - 1)))
    )
    return (sum(ranks[value] for value in alts) - len(alts) * (n + 1) / 2) / math.sqrt(
        variance
    )


def rank_sum_annotations(data):
    for site, ref_base, _, carrier_obs in called_sites(data):
        refs, alts = [o for o in carrier_obs if o.allele == ref_base], [
            o for o in carrier_obs if o.allele != ref_base
        ]
        yield Row(
            site,
            ref_count=len(refs),
            alt_count=len(alts),
            mq_rank_sum=rank_sum([o.mapq for o in refs], [o.mapq for o in alts]),
            read_pos_rank_sum=rank_sum(
                [o.end_distance for o in refs], [o.end_distance for o in alts]
            ),
        )


def call_sample_gvcfs(data):
    zero_depth_call = genotype("N", [], data.ploidy)
    variant_loci = set()
    for call in call_genotypes(data):
        variant_loci |= {
            (call.sample_name, call.chrom, call.pos + i)
            for i in range(len(call.ref_allele))
        }
        yield Row(call, end_pos=call.pos + len(call.ref_allele) - 1, min_dp=None)
    for sample in {row.sample_name for row in data.alignments}:
        for chrom, contig in data.upper.items():
            keyed_calls = []
            for pos in sorted(pos for pos in data.core[chrom] if pos <= len(contig)):
                call = genotyped(data).get((sample, chrom, pos), zero_depth_call)
                gq_band = call["gq"] // 10 * 10 if 60 <= call["gq"] < 99 else call["gq"]
                if (sample, chrom, pos) not in variant_loci:
                    keyed_calls.append(((pos - len(keyed_calls), gq_band), pos, call))
            for _, run in groupby(keyed_calls, key=lambda item: item[0]):
                _, positions, calls = zip(*run)
                location = {
                    "sample_name": sample,
                    "chrom": chrom,
                    "pos": positions[0],
                    "end_pos": positions[-1],
                }
                yield Row(
                    block(calls, contig[positions[0] - 1], data.ploidy) | location
                )


def block(calls, base, ploidy):
    pls_by_dosage = defaultdict(list)
    for n_alleles, pl in {(len(call["alleles"]), tuple(call["pl"])) for call in calls}:
        for gt, value in zip(genotypes_of(n_alleles, ploidy), pl):
            pls_by_dosage[ploidy - gt.count(0)].append(value)
    depths = [call["dp"] for call in calls]
    return Row(
        ref_allele=base,
        alt_alleles=["<NON_REF>"],
        gt=calls[0]["gt"],
        ad=None,
        dp=statistics.median_low(depths),
        min_dp=min(depths),
        gq=min(call["gq"] for call in calls),
        pl=[min(pls_by_dosage[dosage]) for dosage in range(ploidy + 1)],
    )


def stream_gvcf_upsert(data):
    record_versions = grouped(data.gvcf_records, "sample_name", "chrom", "pos").values()
    return [
        max(records, key=lambda record: (record.called_at, record.record_id))
        for records in record_versions
    ]


def remap_pl(pl, numbers, ploidy):
    return {
        gt: pl_at(pl, *(numbers[i] for i in gt))
        for gt in genotypes_of(len(numbers), ploidy)
    }


def extended_alts(record, ref):
    return [
        alt if alt[0] in "*.<" else alt + ref[len(record.ref_allele) :]
        for alt in record.alt_alleles[:-1]
    ]


@cache
def import_cohort_store(data):
    latest_records = sorted(stream_gvcf_upsert(data), key=lambda record: record.pos)
    variants_by_site = dict(
        grouped(
            (
                r
                for r in latest_records
                if len(r.alt_alleles) > 1 and r.pos in data.core[r.chrom]
            ),
            "chrom",
            "pos",
        )
    )
    overlapping_records = {
        (r.chrom, pos, r.sample_name): r
        for r in latest_records
        for pos in range(r.pos, r.end_pos + 1)
        if (r["chrom"], pos) in variants_by_site
    }
    entries = []
    for (chrom, pos, _), record in sorted(overlapping_records.items()):
        ref = min(
            (r.ref_allele for r in variants_by_site[chrom, pos]),
            key=lambda allele: (-len(allele), allele),
        )
        alts = sorted(
            {alt for r in variants_by_site[chrom, pos] for alt in extended_alts(r, ref)}
        )
        sample_alts = extended_alts(record, ref) if record.pos == pos else []
        non_ref_index = len(record.alt_alleles)
        allele_indices = [
            0,
            *(
                sample_alts.index(alt) + 1 if alt in sample_alts else non_ref_index
                for alt in alts
            ),
        ]
        depths = (
            record.ad
            if non_ref_index > 1
            else None if record.min_dp is None else [record.min_dp]
        )
        ad = depths and [
            0 if index == non_ref_index else depths[index] for index in allele_indices
        ]
        pl = record.pl and list(
            remap_pl(record.pl, allele_indices, data.ploidy).values()
        )
        entries.append(
            Row(
                record,
                record_pos=record.pos,
                pos=pos,
                ref_allele=ref,
                alt_alleles=alts,
                ad=ad,
                pl=pl,
            )
        )
    return entries


def allele_quality(samples, heterozygosity):
    """Compute the Phred-scaled allele quality using the exact allele-count recurrence in log space."""
    log_weights = np.zeros(1)
    for pl in samples:
        ploidy = len(pl) - 1
        terms = [
            log_weights - value * math.log(10) / 10 + math.log(math.comb(ploidy, k))
            for k, value in enumerate(pl)
        ]
        log_weights = np.logaddexp.reduce(
            [
                np.pad(t, (k, ploidy - k), constant_values=-np.inf)
                for k, t in enumerate(terms)
            ]
        )
    priors = [heterozygosity / k for k in range(1, len(log_weights))]
    log_joint = (
        log_weights
        + np.log([1 - sum(priors), *priors])
        - [
            math.log(math.comb(len(log_weights) - 1, k))
            for k in range(len(log_weights))
        ]
    )
    return float(10 * (np.logaddexp.reduce(log_joint) - log_joint[0]) / math.log(10))


@cache
def joint_genotype(data):
    sites = []
    for entries in grouped(import_cohort_store(data), "chrom", "pos").values():
        site, entries_with_pl = entries[0], [entry for entry in entries if entry.pl]
        quals = {
            i: allele_quality(
                [
                    list(remap_pl(entry.pl, [0, i], data.ploidy).values())
                    for entry in entries_with_pl
                ],
                0.0029 if len(alt) == len(site.ref_allele) else 0.0017,
            )
            for i, alt in enumerate(site.alt_alleles, 1)
        }
        max_alts = {1: 1023, 2: 43, 4: 10}[data.ploidy]
        allele_indices = [
            0,
            *sorted(
                sorted((i for i in quals if quals[i] >= 30), key=lambda i: -quals[i])[
                    :max_alts
                ]
            ),
        ]
        calls, called_alleles, carrier_depth = [], [], 0
        for entry in entries_with_pl:
            pl = remap_pl(entry.pl, allele_indices, data.ploidy)
            if len(set(pl.values())) > 1:
                gt = min(pl, key=pl.get)
                calls.append(
                    Row(sample_name=entry.sample_name, gt="/".join(map(str, gt)))
                )
                called_alleles += gt
                carrier_depth += (entry.dp or 0) if any(gt) else 0
        if len(allele_indices) > 1:
            alts = [site.alt_alleles[i - 1] for i in allele_indices[1:]]
            ac = [called_alleles.count(i) for i in range(1, len(allele_indices))]
            qual = max(quals.values())
            sites.append(
                Row(
                    site,
                    alt_alleles=alts,
                    qual=qual,
                    ac=ac,
                    an=len(called_alleles),
                    calls=calls,
                    qd=ratio(qual, carrier_depth),
                    kept=allele_indices,
                    cells=entries,
                )
            )
    return sites


def update_cohort_calls(data):
    old_records = [
        record
        for record in data.gvcf_records
        if record.called_at < datetime(2024, 5, 1, tzinfo=UTC)
    ]
    old_sites, new_sites = (
        {(s.chrom, s.pos): s for s in joint_genotype(source)}
        for source in (Data(data.folder, gvcf_records=old_records), data)
    )
    for chrom, pos in old_sites.keys() | new_sites.keys():
        old, new = old_sites.get((chrom, pos), {}), new_sites.get((chrom, pos), {})
        if not old or not new:
            change_kind = "removed" if old else "added"
        else:
            alleles_changed = (old.ref_allele, old.alt_alleles) != (
                new.ref_allele,
                new.alt_alleles,
            )
            change_kind = (
                "alleles"
                if alleles_changed
                else "counts" if old.ac != new.ac else "same"
            )
        fields = {"alts": "alt_alleles", "ac": "ac", "an": "an"}
        diff_columns = {
            f"{prefix}_{suffix}": site.get(field)
            for prefix, site in (("old", old), ("new", new))
            for suffix, field in fields.items()
        }
        yield Row(diff_columns, chrom=chrom, pos=pos, change_kind=change_kind)


def call_cohort(data):
    """Return annotated, joint-genotyped sites. Duplicate alignments must already be marked or removed."""
    records = [
        Row(record, record_id=i, called_at=0)
        for i, record in enumerate(call_sample_gvcfs(data))
    ]
    annotations = {
        (a.chrom, a.pos): a | b
        for a, b in zip(site_annotations(data), rank_sum_annotations(data))
    }
    sites = joint_genotype(Data(data.folder, gvcf_records=records, ploidy=data.ploidy))
    return [
        Row(site | annotations[site.chrom, site.pos], ploidy=data.ploidy)
        for site in sites
    ]


def alignments_to_cohort_variants(data):
    return call_cohort(Data(data.folder, alignments=list(mark_duplicates(data))))


def call_haploid_and_pooled(data):
    marked = list(mark_duplicates(data))
    return [
        site
        for ploidy in (1, 4)
        for site in call_cohort(Data(data.folder, alignments=marked, ploidy=ploidy))
    ]


call_genotypes_from_pages = call_genotypes
joint_genotype_sites = joint_genotype


def all_sites_confidence(data):
    samples = {row.sample_name for row in data.alignments}
    zero_depth_call = genotype("N", [], data.ploidy)
    for chrom, contig in data.upper.items():
        for pos in data.core[chrom].intersection(range(len(contig) + 1)):
            calls = [
                genotyped(data).get((sample, chrom, pos), zero_depth_call)
                for sample in samples
            ]
            hom_refs = [call for call in calls if not any(call["called"])]
            n_confident = sum(call["gq"] >= 20 for call in hom_refs)
            n_uncovered = sum(not call["dp"] for call in calls)
            yield Row(
                chrom=chrom,
                pos=pos,
                ref_base=contig[pos - 1],
                dp=sum(call["dp"] for call in calls),
                ref_depth=sum(call["ad"][0] for call in calls),
                ref_gq_sum=sum(call["gq"] for call in hom_refs),
                variant_samples=len(calls) - len(hom_refs),
                ref_samples=n_confident,
                unsure_samples=len(hom_refs) - n_confident - n_uncovered,
                uncovered_samples=n_uncovered,
            )
