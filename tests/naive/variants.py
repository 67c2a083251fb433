"""Normalization, hard filtering and summary statistics for cohort variants."""

import re
from collections import Counter
from functools import cache
from itertools import combinations

from tests.naive.alignments import contig_key
from tests.naive.common import (
    Row,
    allele_type,
    genotypes_of,
    grouped,
    parse_info,
    parse_filter_labels,
    mean,
    parse_float,
    pl_at,
    ratio,
    titv,
    parse_int,
)

# Each rule is (filter label, field, minimum, maximum). Bounds are inclusive.
COMMON_RULES = [
    ("DP1", "DP", 1, None),
    ("QD2", "QD", 2, None),
    ("QUAL30", "qual", 30, None),
]
INDEL_RULES = [
    *COMMON_RULES,
    ("FS200", "FS", None, 200),
    ("ReadPosRankSum-20", "ReadPosRankSum", -20, None),
]
SNP_RULES = [
    *COMMON_RULES,
    ("SOR3", "SOR", None, 3),
    ("FS60", "FS", None, 60),
    ("MQ40", "MQ", 40, None),
    ("MQRankSum-12.5", "MQRankSum", -12.5, None),
    ("ReadPosRankSum-8", "ReadPosRankSum", -8, None),
]


@cache
def split_multiallelics(data):
    rows = []
    for record in data.cohort_variants:
        for k, alt in enumerate(record.alt_alleles, 1):
            ac, af = (
                dict(enumerate(parse_info(record.info).get(key, "").split(","), 1)).get(
                    k
                )
                for key in ("AC", "AF")
            )
            genotypes = [
                Row(
                    g,
                    gt=g["gt"]
                    and "".join(
                        str(int(int(t) == k)) if t.isdigit() else t
                        for t in re.split(r"(\d+)", g["gt"])
                    ),
                    ad=g["ad"] and [g["ad"][0], g["ad"][k]],
                    pl=g["pl"]
                    and [g["pl"][0], pl_at(g["pl"], 0, k), pl_at(g["pl"], k, k)],
                )
                for g in record.genotypes
            ]
            rows.append(
                Row(
                    record,
                    alt_index=k,
                    alt_allele=alt,
                    ac=parse_int(ac),
                    af=parse_float(af),
                    genotypes=genotypes,
                )
            )
    return rows


def join_multiallelics(data):
    for (chrom, pos), records in grouped(
        sorted(data.cohort_variants, key=lambda r: r.record_id), "chrom", "pos"
    ).items():
        ref = max((record.ref_allele.upper() for record in records), key=len)
        compatible_records = [
            record for record in records if ref.startswith(record.ref_allele.upper())
        ]
        padded_alleles = [
            [
                None,
                *(
                    a.upper()
                    + (
                        ""
                        if allele_type("", a) == "SYMBOLIC"
                        else ref[len(r.ref_allele) :]
                    )
                    for a in r.alt_alleles
                ),
            ]
            for r in compatible_records
        ]
        alleles = list(
            dict.fromkeys(
                allele for local_alleles in padded_alleles for allele in local_alleles
            )
        )
        genotypes, unplaced_count = [], 0
        for sample in sorted(g["sample_name"] for g in records[0].genotypes):
            calls = [
                (local_alleles, g)
                for local_alleles, r in zip(padded_alleles, compatible_records)
                for g in r.genotypes
                if g["sample_name"] == sample
            ]
            ad = [
                next(
                    (
                        g["ad"][local_alleles.index(a)]
                        for local_alleles, g in calls
                        if a in local_alleles and g["ad"]
                    ),
                    None,
                )
                for a in alleles
            ]
            pl = [
                next(
                    (
                        pl_at(g["pl"], local_alleles.index(a), local_alleles.index(b))
                        for local_alleles, g in calls
                        if a in local_alleles and b in local_alleles and g["pl"]
                    ),
                    None,
                )
                for a, b in (
                    (alleles[j], alleles[k]) for j, k in genotypes_of(len(alleles))
                )
            ]
            gt, *other_gts = (
                [
                    str(alleles.index(local_alleles[int(t)])) if t.isdigit() else t
                    for t in re.split("([/|])", g["gt"] or "./.")
                ]
                for local_alleles, g in calls
            )
            for other_gt in other_gts:
                for allele_index in [
                    t for t in other_gt if t not in ("0", ".", "/", "|", *gt)
                ]:
                    if free_slots := [n for n, t in enumerate(gt) if t in ("0", ".")]:
                        gt[free_slots[0]] = allele_index
                    unplaced_count += not free_slots
            genotypes.append(Row(sample_name=sample, ad=ad, pl=pl, gt="".join(gt)))
        yield Row(
            chrom=chrom,
            pos=pos,
            ref_allele=ref,
            alt_alleles=alleles[1:],
            qual=max(
                (
                    record.qual
                    for record in compatible_records
                    if record.qual is not None
                ),
                default=None,
            ),
            record_count=len(compatible_records),
            conflicts=len(records) - len(compatible_records),
            genotypes=genotypes,
            unplaced=unplaced_count,
            filters=";".join(
                sorted(
                    set().union(
                        *(
                            parse_filter_labels(record.filters)
                            for record in compatible_records
                        )
                    )
                )
            )
            or None,
        )


def normalize_joined_sites(data):
    def left_align_record(record):
        contig, pos = data.upper.get(record.chrom, ""), record.pos
        alleles = [
            allele.upper() for allele in (record.ref_allele, *record.alt_alleles)
        ]
        ref_ok = contig[pos - 1 : pos - 1 + len(alleles[0])] == alleles[0]
        if (
            ref_ok
            and alleles[0] not in alleles[1:]
            and set("".join(alleles)) <= set("ACGTN")
        ):
            while len({allele[-1] for allele in alleles}) == 1 and (
                pos > 1 or min(map(len, alleles)) > 1
            ):
                if min(map(len, alleles)) == 1:
                    pos, alleles = pos - 1, [
                        contig[pos - 2] + allele for allele in alleles
                    ]
                alleles = [allele[:-1] for allele in alleles]
            while (
                min(map(len, alleles)) > 1
                and len({allele[0] for allele in alleles}) == 1
            ):
                pos, alleles = pos + 1, [allele[1:] for allele in alleles]
        return Row(record, pos=pos, ref_allele=alleles[0], alt_alleles=alleles[1:])

    for site in join_multiallelics(
        Row(cohort_variants=list(map(left_align_record, data.cohort_variants)))
    ):
        called_alleles = [
            int(allele_index)
            for g in site.genotypes
            for allele_index in re.findall(r"\d+", g.gt)
        ]
        if any(
            ac := [called_alleles.count(n + 1) for n in range(len(site.alt_alleles))]
        ):
            variant_id = f"{site.chrom}:{site.pos}:{site.pos}:{site.ref_allele}:{','.join(site.alt_alleles)}"
            yield Row(
                site,
                variant_id=variant_id,
                ac=ac,
                an=len(called_alleles),
                calls=site.genotypes,
            )


def sample_pair_distances(data):
    dosages_by_site = {}
    for row in sorted(
        passing_variants(data), key=lambda row: (row.record_id, row.alt_index)
    ):
        if row.variant_type == "SNP":
            dosages = {
                g.sample_name: g.gt.count("1")
                for g in row.genotypes
                if g.gt and "." not in g.gt
            }
            dosages_by_site.setdefault(variant_key(row), dosages)
    for a, b in combinations(
        sorted(g["sample_name"] for g in data.cohort_variants[0].genotypes), 2
    ):
        diffs = [
            abs(dosages[a] - dosages[b])
            for dosages in dosages_by_site.values()
            if a in dosages and b in dosages
        ]
        ibs_counts = {f"ibs{2 - n}": diffs.count(n) for n in range(3)}
        yield Row(
            ibs_counts,
            sample_a=a,
            sample_b=b,
            site_count=len(diffs),
            distance=ratio(sum(diffs), 2 * len(diffs)),
        )


def respelled(data, row):
    contig = data.upper.get(row.chrom, "")
    pos = row.pos
    ref = row.ref_allele.upper()
    alt = row.alt_allele.upper()
    ref_ok = contig[pos - 1 : pos - 1 + len(ref)] == ref
    if ref_ok and ref != alt and set(ref + alt) <= set("ACGTN"):
        while ref[-1] == alt[-1]:
            if min(len(ref), len(alt)) == 1:
                if pos == 1:
                    break
                pos, ref, alt = pos - 1, contig[pos - 2] + ref, contig[pos - 2] + alt
            ref, alt = ref[:-1], alt[:-1]
        while min(len(ref), len(alt)) > 1 and ref[0] == alt[0]:
            pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return Row(
        row, pos=pos, ref_allele=ref, alt_allele=alt, shift=row.pos - pos, ref_ok=ref_ok
    )


def variant_key(row):
    return row.chrom, row.pos, row.ref_allele, row.alt_allele


def left_align(data):
    return [respelled(data, row) for row in split_multiallelics(data)]


def check_ref(data):
    for record in data.cohort_variants:
        ref = record.ref_allele.upper()
        alts = [alt.upper() for alt in record.alt_alleles]
        bases = data.upper.get(record.chrom, "")[
            record.pos - 1 : record.pos - 1 + len(ref)
        ]
        bases = bases if len(bases) == len(ref) else None
        status = (
            "off_genome"
            if bases is None
            else "match" if bases == ref else "swapped" if bases in alts else "mismatch"
        )
        if status == "swapped":
            alts[alts.index(bases)] = ref
        yield Row(
            record,
            status=status,
            genome_bases=bases,
            fixed_ref=bases or ref,
            fixed_alts=alts,
        )


@cache
def normalize_variants(data):
    return [
        Row(
            r,
            variant_id=f"{r.chrom}:{r.pos}:{r.pos}:{r.ref_allele}:{r.alt_allele}",
            variant_type=allele_type(r.ref_allele, r.alt_allele),
        )
        for r in left_align(data)
        if r.ac
    ]


def apply_filter_rules(data, rules_by_type):
    for row in normalize_variants(data):
        if row.variant_type in rules_by_type:
            labels = parse_filter_labels(row.filters)
            for label, key, min_value, max_value in rules_by_type[row.variant_type]:
                value = (
                    row.qual
                    if key == "qual"
                    else parse_float(parse_info(row.info).get(key))
                )
                if value is not None and (
                    value < min_value if max_value is None else value > max_value
                ):
                    labels.add(label)
            yield Row(row, filters=";".join(sorted(labels)) or "PASS")


def hard_filter_variants(data):
    return list(apply_filter_rules(data, {"SNP": INDEL_RULES, "INDEL": INDEL_RULES}))


def hard_filter_by_type(data):
    return list(apply_filter_rules(data, {"SNP": SNP_RULES, "INDEL": INDEL_RULES}))


def passing_variants(data):
    return [row for row in hard_filter_variants(data) if row.filters == "PASS"]


def variant_calling_stats(data):
    raw_counts, pass_counts = (
        Counter(row.variant_type for row in rows)
        for rows in (hard_filter_variants(data), passing_variants(data))
    )
    return [
        Row(
            snps_raw=raw_counts["SNP"],
            snps_pass=pass_counts["SNP"],
            indels_raw=raw_counts["INDEL"],
            indels_pass=pass_counts["INDEL"],
        )
    ]


def sample_genotype_qc(data):
    calls = []
    for row in passing_variants(data):
        dosages = [
            None if g.gt is None or "." in g.gt else g.gt.count("1")
            for g in row.genotypes
        ]
        is_private = sum(map(bool, dosages)) == 1
        calls += [
            Row(
                g,
                copies=dosage,
                alone=is_private,
                change=(row.ref_allele, row.alt_allele),
            )
            for g, dosage in zip(row.genotypes, dosages)
        ]
    for sample, sample_calls in grouped(calls, "sample_name").items():
        dosage_counts, non_ref_calls = Counter(call.copies for call in sample_calls), [
            call for call in sample_calls if call.copies
        ]
        yield Row(
            sample_name=sample,
            no_calls=dosage_counts[None],
            hom_ref=dosage_counts[0],
            het=dosage_counts[1],
            hom_alt=dosage_counts[2],
            private_variants=sum(call.alone for call in non_ref_calls),
            het_rate=ratio(dosage_counts[1], len(non_ref_calls)),
            mean_dp=mean(call.dp for call in sample_calls if call.dp is not None),
            titv=titv(call.change for call in non_ref_calls),
        )


def callset_evaluation(data):
    known_sites = (
        site for site in data.known_sites if not parse_filter_labels(site.filters)
    )
    truth_keys = {
        variant_key(respelled(data, Row(site, alt_allele=alt)))
        for site in known_sites
        for alt in site.alt_alleles
    }
    exploded_rows = (
        Row(row, label=label)
        for row in hard_filter_by_type(data)
        for label in row.filters.split(";")
    )
    for (_, label), rows in grouped(exploded_rows, "variant_type", "label").items():
        yield Row(
            rows[0],
            variant_count=len(rows),
            sole_count=sum(row.filters == label for row in rows),
            trusted_count=sum(variant_key(row) in truth_keys for row in rows),
            titv=titv((row.ref_allele, row.alt_allele) for row in rows),
        )


def as_text(value):
    return (
        "."
        if value is None
        else ",".join(map(as_text, value)) if isinstance(value, list) else str(value)
    )


def export_vcf(data):
    for line_no, r in enumerate(
        sorted(
            data.cohort_variants,
            key=lambda r: (contig_key(data, r.chrom), r.pos, r.record_id),
        ),
        1,
    ):
        format_keys = [
            "gt",
            *(
                key
                for key in ("ad", "dp", "gq", "pgt", "pid", "pl", "ps")
                if any(g[key] is not None for g in r.genotypes)
            ),
        ]
        cells = [
            ":".join(as_text(g[key]) for key in format_keys)
            for g in sorted(r.genotypes, key=lambda g: g["sample_name"])
        ]
        qual = None if r.qual is None else f"{r.qual:.2f}"
        site_fields = [
            r.chrom,
            r.pos,
            r.variant_id,
            r.ref_allele,
            r.alt_alleles,
            qual,
            r.filters,
            r.info,
            ":".join(format_keys).upper(),
        ]
        yield Row(
            line_no=line_no, line_text="\t".join([*map(as_text, site_fields), *cells])
        )
