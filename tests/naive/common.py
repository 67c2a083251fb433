"""In-memory tables and helpers shared by the brute-force reference implementations."""

import math
import re
from collections import defaultdict
from fractions import Fraction
from functools import cache, cached_property
from itertools import combinations_with_replacement

import pyarrow.parquet as pq

COMPLEMENT = str.maketrans("ACGT", "TGCA")


class Row(dict):
    """A dict whose values can also be read as attributes."""

    def __getattr__(self, name):
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None


class Data:
    """A directory of Parquet tables, each loaded into a list of rows on first access."""

    ploidy = 2

    def __init__(self, folder, **overrides):
        self.folder = str(folder)
        self.__dict__.update(overrides)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        self.__dict__[table] = [
            Row(row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        return self.__dict__[table]

    @cached_property
    def contigs(self):
        """Reference sequences keyed by contig name, in contig order and with case preserved."""
        by_contig = grouped(sorted(self.genome, key=lambda tile: tile.tile_id), "chrom")
        return {
            chrom: "".join(t.bases for t in sorted(tiles, key=lambda t: t.start_pos))
            for chrom, tiles in by_contig.items()
        }

    @cached_property
    def upper(self):
        return {chrom: bases.upper() for chrom, bases in self.contigs.items()}

    @cached_property
    def intervals(self):
        intervals = []
        for line in self.bed_lines:
            fields = line.line_text.split("\t")
            bounds = [parse_int(text) for text in fields[1:3]]
            if (
                not line.line_text.startswith("#")
                and len(bounds) == 2
                and None not in bounds
                and bounds[0] < bounds[1]
            ):
                intervals.append(
                    Row(
                        line,
                        chrom=fields[0],
                        start_pos=bounds[0],
                        end_pos=bounds[1],
                        fields=fields,
                    )
                )
        return intervals

    @cached_property
    def markers(self):
        return [
            interval
            for interval in self.intervals
            if interval.file_name == "markers.bed"
        ]

    @cached_property
    def core(self):
        """The 1-based core.bed positions per contig, capped far enough past the contig end to cover all test rows."""
        positions = defaultdict(set)
        for interval in self.intervals:
            if interval.file_name == "core.bed":
                max_pos = len(self.contigs.get(interval.chrom, "")) + 20_000
                positions[interval.chrom].update(
                    range(interval.start_pos + 1, min(interval.end_pos, max_pos) + 1)
                )
        return positions


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def parse_int(text):
    return int(text) if text is not None and re.fullmatch("[0-9]{1,18}", text) else None


def parse_float(text):
    if text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_info(text):
    values = {}
    for entry in (text or "").split(";"):
        key, _, value = entry.partition("=")
        values.setdefault(key, value)
    return values


def parse_filter_labels(filters):
    return set((filters or "").split(";")) - {"PASS", ".", ""}


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def mean(values):
    values = list(values)
    return ratio(sum(values), len(values))


def round_half_up(value, decimals=0):
    return math.floor(Fraction(value) * 10**decimals + Fraction(1, 2)) / 10**decimals


def reverse_complement(bases):
    return bases.translate(COMPLEMENT)[::-1]


def allele_type(ref, alt):
    if alt in ("*", ".") or alt.startswith("<"):
        return "SYMBOLIC"
    return "INDEL" if len(ref) != len(alt) else "SNP" if len(ref) == 1 else "MNP"


def record_type(ref, alts):
    allele_types = {allele_type(ref, alt) for alt in alts}
    return allele_types.pop() if len(allele_types) == 1 else "MIXED"


def titv(allele_pairs):
    snps = [
        {ref.upper(), alt.upper()}
        for ref, alt in allele_pairs
        if allele_type(ref, alt) == "SNP"
    ]
    transitions = sum(snp in ({"A", "G"}, {"C", "T"}) for snp in snps)
    return ratio(transitions, len(snps) - transitions)


@cache
def genotypes_of(alleles, ploidy=2):
    """Return all genotypes for the given number of alleles as sorted allele index tuples, in VCF order."""
    return sorted(
        combinations_with_replacement(range(alleles), ploidy), key=lambda gt: gt[::-1]
    )


def pl_at(pl, *allele_indices):
    return pl[
        genotypes_of(max(allele_indices) + 1, len(allele_indices)).index(
            tuple(sorted(allele_indices))
        )
    ]


def alt_allele_fraction(ref_depth, alt_depth):
    return (
        float(round(Fraction(alt_depth, ref_depth + alt_depth), 3))
        if ref_depth + alt_depth
        else None
    )
