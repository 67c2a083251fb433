"""Parsing and analysis of VCF files and tab-delimited wide tables."""

import math
import re
from fractions import Fraction

from tests.naive.common import (
    Row,
    grouped,
    parse_info,
    parse_filter_labels,
    mean,
    parse_float,
    record_type,
    alt_allele_fraction,
    titv,
    parse_int,
)

GENOTYPE_FIELDS = ("gt", "ad", "dp", "gq", "pgt", "pid", "pl", "ps")
EFFECT_FIELDS = (
    """allele annotation impact gene_name gene_id feature_type feature_id biotype
    exon_rank hgvs_c hgvs_p cdna_pos cds_pos aa_pos distance errors""".split()
)


def parse_data_lines(lines, is_header):
    """Yield (line, column names, fields) for each well-formed data line."""
    for file_lines in grouped(
        sorted(lines, key=lambda line: line.line_id), "file_name"
    ).values():
        columns = next(
            line.line_text for line in file_lines if is_header(line.line_text)
        ).split("\t")
        for line in file_lines:
            fields = line.line_text.split("\t")
            if len(fields) == len(columns) and parse_int(fields[1]) is not None:
                yield line, columns, fields


def vcf_records(data):
    for line, columns, fields in parse_data_lines(
        data.vcf_lines, lambda text: text.startswith("#CHROM")
    ):
        if not line.line_text.startswith("#"):
            cells = [
                dict(zip(fields[8].lower().split(":"), cell.split(":")))
                for cell in fields[9:]
            ]
            samples = [
                Row(
                    {
                        key: None if cell.get(key) in ("", ".") else cell.get(key)
                        for key in GENOTYPE_FIELDS
                    },
                    sample_name=name,
                )
                for name, cell in zip(columns[9:], cells)
            ]
            site = dict(
                zip(
                    (
                        "chrom",
                        "pos",
                        "variant_id",
                        "ref_allele",
                        "alt_text",
                        "qual",
                        "filters",
                        "info",
                    ),
                    fields,
                )
            )
            yield Row(
                line | site,
                pos=int(fields[1]),
                variant_type=record_type(fields[3], fields[4].split(",")),
                samples=samples,
            )


def cast_genotype_fields(cell):
    array_fields = {
        key: cell[key] and [parse_int(text) for text in cell[key].split(",")]
        for key in ("ad", "pl")
    }
    return (
        cell | array_fields | {key: parse_int(cell[key]) for key in ("dp", "gq", "ps")}
    )


def read_vcf(data):
    for record in vcf_records(data):
        for cell in record.samples:
            yield Row(
                record | cast_genotype_fields(cell),
                variant_id=None if record.variant_id == "." else record.variant_id,
                alt_alleles=(
                    [] if record.alt_text == "." else record.alt_text.split(",")
                ),
                qual=parse_float(record.qual),
                filters=None if record.filters == "." else record.filters.split(";"),
                info_keys=(
                    []
                    if record.info == "."
                    else [entry.split("=")[0] for entry in record.info.split(";")]
                ),
                qd=parse_float(parse_info(record.info).get("QD")),
            )


def split_all_effects(data):
    for record in vcf_records(data):
        ann = parse_info(record.info).get("ANN", "")
        for effect_no, entry in enumerate(
            [] if ann in ("", ".") else ann.split(","), 1
        ):
            fields = entry.split("|") + [""] * 16
            yield Row(
                {name: value or None for name, value in zip(EFFECT_FIELDS, fields)},
                line_id=record.line_id,
                effect_no=effect_no,
            )


def apply_recalibration(data):
    for record in vcf_records(data):
        mode = "SNP" if record.variant_type in ("SNP", "MNP") else "INDEL"
        score = parse_float(parse_info(record.info).get("VQSLOD"))
        labels = parse_filter_labels(record.filters)
        if score is not None and score < {"SNP": 0, "INDEL": -2}[mode]:
            labels.add("LOW_VQSLOD")
        filters = ";".join(sorted(labels)) or (
            "PASS" if score is not None or record.filters == "PASS" else None
        )
        yield Row(
            record, recal_mode=mode, vqslod=score, filters=filters, is_kept=not labels
        )


def known_positions(data):
    return {
        (site.chrom, site.pos)
        for site in data.known_sites
        if not parse_filter_labels(site.filters)
    }


def recalibration_tranches(data):
    truth_sites = known_positions(data)
    for mode, records in grouped(
        (r for r in apply_recalibration(data) if r.vqslod is not None), "recal_mode"
    ).items():
        by_origin = grouped(
            (
                Row(r, origin="known" if (r.chrom, r.pos) in truth_sites else "novel")
                for r in records
            ),
            "origin",
        )
        scores = sorted((record.vqslod for record in by_origin["known"]), reverse=True)
        for tranche in ("90.0", "99.0", "99.9", "100.0") if scores else ():
            row = Row(
                recal_mode=mode,
                tranche=tranche,
                min_vqslod=scores[math.ceil(Fraction(tranche) * len(scores) / 100) - 1],
            )
            for origin in "known", "novel":
                passing_records = [
                    record
                    for record in by_origin[origin]
                    if record.vqslod >= row.min_vqslod
                ]
                row[f"{origin}_count"], row[f"{origin}_titv"] = (
                    len(passing_records),
                    titv((r.ref_allele, r.alt_text) for r in passing_records),
                )
            yield row


def variants_to_table(data):
    for record in vcf_records(data):
        if not parse_filter_labels(record.filters):
            alleles, cells = [record.ref_allele, *record.alt_text.split(",")], []
            for cell in record.samples:
                gt = cell.gt and "".join(
                    alleles[int(t)] if t.isdigit() else t
                    for t in re.split(r"(\d+)", cell.gt)
                )
                cells += [Row(cell, gt=gt)[key] or "NA" for key in GENOTYPE_FIELDS]
            yield Row(
                record,
                ann_fields=(
                    parse_info(record.info).get("ANN", "NA").split("|") + [""] * 16
                )[:16],
                sample_cells=cells,
            )


def wide_rows(data):
    for line, columns, fields in parse_data_lines(data.wide_lines, lambda text: True):
        values = [None if text in ("", "NA") else text for text in fields]
        samples = {}
        for column, value in zip(columns[21:], values[21:]):
            name, _, key = column.rpartition(".")
            samples.setdefault(name, Row(sample_name=name))[key.lower()] = value
        site = dict(
            zip(
                [
                    "chrom",
                    "pos",
                    "ref_allele",
                    "alt_text",
                    "variant_type",
                    *EFFECT_FIELDS,
                ],
                values,
            )
        )
        yield Row(
            line | site,
            pos=int(fields[1]),
            samples=list(samples.values()),
            written=(fields[0], int(fields[1]), *fields[2:4]),
        )


def frequency(ad):
    depths = [parse_int(text) for text in (ad or "").split(",")]
    return None if None in depths else alt_allele_fraction(depths[0], depths[-1])


def genotypes_long(data):
    return [
        Row(row | cast_genotype_fields(cell))
        for row in wide_rows(data)
        for cell in row.samples
    ]


def allele_frequency_table(data):
    return [
        Row(row | cell, alt_allele_freq=frequency(cell.ad))
        for row in wide_rows(data)
        for cell in row.samples
        if frequency(cell.ad)
    ]


def marker_mutation_prevalence(data):
    protein_altering_rows = (
        row
        for row in sorted(wide_rows(data), key=lambda row: row.line_id)
        if row.impact in ("HIGH", "MODERATE")
    )
    marker_rows = (
        row
        for row in protein_altering_rows
        if any(
            m.chrom == row.chrom and m.start_pos < row.pos <= m.end_pos
            for m in data.markers
        )
    )
    for variant_key, rows in grouped(marker_rows, "written").items():
        frequencies = {
            c.sample_name: frequency(c.ad)
            for row in reversed(rows)
            for c in row.samples
            if frequency(c.ad) is not None
        }.values()
        yield Row(
            rows[0]
            | dict(zip(("chrom", "pos", "ref_allele", "alt_text"), variant_key)),
            typed_samples=len(frequencies),
            carriers=sum(freq > 0 for freq in frequencies),
            mixed_carriers=sum(0 < freq < 1 for freq in frequencies),
            prevalence=mean(freq > 0 for freq in frequencies),
            mean_frequency=mean(frequencies),
        )
