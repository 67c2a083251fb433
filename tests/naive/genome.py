"""Genome, gene models, target regions and file listings."""

import hashlib
import re
from collections import Counter
from functools import cache
from urllib.parse import unquote

from tests.naive.common import Row, grouped, parse_float, reverse_complement, parse_int

# The standard genetic code, by amino acid.
CODON_TABLE = {
    codon: amino_acid
    for amino_acid, codons in {
        "A": "GCT GCC GCA GCG",
        "C": "TGT TGC",
        "D": "GAT GAC",
        "E": "GAA GAG",
        "F": "TTT TTC",
        "G": "GGT GGC GGA GGG",
        "H": "CAT CAC",
        "I": "ATT ATC ATA",
        "K": "AAA AAG",
        "L": "TTA TTG CTT CTC CTA CTG",
        "M": "ATG",
        "N": "AAT AAC",
        "P": "CCT CCC CCA CCG",
        "Q": "CAA CAG",
        "R": "CGT CGC CGA CGG AGA AGG",
        "S": "TCT TCC TCA TCG AGT AGC",
        "T": "ACT ACC ACA ACG",
        "V": "GTT GTC GTA GTG",
        "W": "TGG",
        "Y": "TAT TAC",
        "*": "TAA TAG TGA",
    }.items()
    for codon in codons.split()
}


def translate(bases):
    return "".join(
        CODON_TABLE.get(bases[n : n + 3], "X") for n in range(0, len(bases) - 2, 3)
    )


def feature_lines(data):
    for line in sorted(data.gff_lines, key=lambda line: line.line_id):
        fields = line.line_text.split("\t")
        if not line.line_text.startswith("#") and len(fields) == 9:
            start = parse_int(fields[3])
            end = parse_int(fields[4])
            if start and end and start <= end:
                yield (
                    Row(
                        line_id=line.line_id,
                        chrom=fields[0],
                        feature_type=fields[2],
                        start_pos=start - 1,
                        end_pos=end,
                    ),
                    fields,
                )


def parse_raw_attributes(text):
    return dict(
        reversed([entry.split("=", 1) for entry in text.split(";") if "=" in entry])
    )


def read_gff(data):
    for feature, fields in feature_lines(data):
        raw_attributes = parse_raw_attributes(fields[8])
        attributes = {key: unquote(value) for key, value in raw_attributes.items()}
        yield Row(
            feature,
            origin=fields[1],
            score=parse_float(fields[5]),
            strand=fields[6] if fields[6] in ("+", "-") else None,
            phase=int(fields[7]) if fields[7] in ("0", "1", "2") else None,
            feature_id=attributes.get("ID"),
            feature_name=attributes.get("Name"),
            description=attributes.get("description"),
            parents=(
                [unquote(parent) for parent in raw_attributes["Parent"].split(",")]
                if "Parent" in raw_attributes
                else []
            ),
            attribute_count=len(raw_attributes),
        )


def gff_to_bed(data):
    rows = []
    for feature, f in feature_lines(data):
        name = parse_raw_attributes(f[8]).get("ID", ".")
        text = "\t".join(
            [
                f[0],
                str(feature.start_pos),
                str(feature.end_pos),
                name,
                f[5],
                f[6],
                f[1],
                f[2],
                f[7],
                f[8],
            ]
        )
        if "protein_coding_gene" in text:
            rows.append(Row(feature, bed_text=text))
    rows.sort(key=lambda row: (row.chrom, row.start_pos, row.end_pos, row.line_id))
    return [Row(row, line_no=n) for n, row in enumerate(rows, 1)]


def fasta_text(data):
    return "".join(
        f">{chrom}\n"
        + "".join(bases[n : n + 60] + "\n" for n in range(0, len(bases), 60))
        for chrom, bases in data.contigs.items()
    )


def prepare_reference(data):
    fasta_bytes = fasta_text(data).encode()
    gene_counts = Counter(row.chrom for row in gff_to_bed(data))
    for ordinal, (chrom, bases) in enumerate(data.upper.items()):
        header = f">{chrom}\n".encode()
        yield Row(
            chrom=chrom,
            ordinal=ordinal,
            contig_length=len(bases),
            md5_hex=hashlib.md5(bases.encode()).hexdigest(),
            fasta_offset=fasta_bytes.index(header) + len(header),
            bed_rows=gene_counts[chrom],
        )


def read_fasta(data):
    records, current_by_file = [], {}
    for line in sorted(data.fasta_lines, key=lambda line: line.line_id):
        if line.line_text.startswith(">"):
            name = re.split("[ \t\r]", line.line_text[1:])[0]
            description = line.line_text[1 + len(name) :].strip(" \t\r") or None
            current_by_file[line.file_name] = Row(
                line, record_name=name, description=description, residues=""
            )
            records.append(current_by_file[line.file_name])
        elif line.file_name in current_by_file:
            current_by_file[line.file_name]["residues"] += re.sub(
                "[ \t\r]", "", line.line_text
            ).upper()
    return [Row(record, residue_count=len(record.residues)) for record in records]


def read_bed(data):
    for intervals in grouped(data.intervals, "file_name", "chrom").values():
        for interval in intervals:
            span, expanded_span = None, (interval.start_pos, interval.end_pos)
            while expanded_span != span:
                span = expanded_span
                mergeable = [
                    other
                    for other in intervals
                    if other.start_pos <= span[1] and span[0] <= other.end_pos
                ]
                expanded_span = min(other.start_pos for other in mergeable), max(
                    other.end_pos for other in mergeable
                )
            label = next(
                (text for text in interval.fields[3:4] if text not in ("", ".")), None
            )
            yield Row(
                interval,
                label=label,
                extra=interval.fields[4:],
                merged_start=span[0],
                merged_end=span[1],
            )


def fetch_reference(data):
    for row in data.intervals:
        bases = (
            data.contigs[row.chrom][row.start_pos : row.end_pos]
            if row.chrom in data.contigs
            else None
        )
        yield Row(
            row,
            bases=bases,
            is_complete=len(bases or "") == row.end_pos - row.start_pos,
        )


@cache
def build_transcripts(data):
    features = list(read_gff(data))
    by_id = {
        feature.feature_id: feature
        for feature in reversed(features)
        if feature.feature_id is not None
    }
    children = grouped(
        (Row(f, parent=parent) for f in features for parent in f.parents),
        "parent",
        "chrom",
        "feature_type",
    )
    transcripts = []
    for feature_id, feature in by_id.items():
        exons, cds = (
            sorted(
                {
                    (f.start_pos, f.end_pos)
                    for f in children[feature_id, feature.chrom, feature_type]
                }
            )
            for feature_type in ("exon", "CDS")
        )
        if not exons and not cds:
            continue
        gene_id = feature.parents[0] if feature.parents else feature_id
        gene_name = by_id[gene_id].feature_name if gene_id in by_id else None
        contig, bases = data.upper.get(feature.chrom, ""), None
        if cds and all(end <= len(contig) for _, end in cds):
            bases = "".join(contig[start:end] for start, end in cds)
            bases = reverse_complement(bases) if feature.strand == "-" else bases
        transcripts.append(
            Row(
                feature,
                transcript_id=feature_id,
                gene_id=gene_id,
                gene_name=gene_id if gene_name is None else gene_name,
                biotype="protein_coding" if cds else feature.feature_type,
                strand=feature.strand or "+",
                exons=[
                    Row(start_pos=start, end_pos=end) for start, end in exons or cds
                ],
                cds=[Row(start_pos=start, end_pos=end) for start, end in cds],
                cds_bases=bases,
            )
        )
    return transcripts


def build_annotation_database(data):
    expected = {}
    for record in read_fasta(data):
        if record.file_name == "protein.fa":
            expected.setdefault(
                ("protein.fa", record.record_name.replace("1-p1", "1", 1)),
                record.residues.removesuffix("*"),
            )
        else:
            expected.setdefault((record.file_name, record.record_name), record.residues)

    def get_match_status(key, sequence):
        return (
            "missing"
            if key not in expected
            else "match" if expected[key] == sequence else "mismatch"
        )

    for transcript in build_transcripts(data):
        if transcript.cds_bases is not None:
            translation = translate(transcript.cds_bases)
            protein = translation.removesuffix("*")
            yield Row(
                transcript,
                protein_length=len(protein),
                cds_status=get_match_status(
                    ("cds.fa", transcript.transcript_id), transcript.cds_bases
                ),
                protein_status=get_match_status(
                    ("protein.fa", transcript.transcript_id), protein
                ),
                is_complete=transcript.cds_bases[:3] == "ATG"
                and len(transcript.cds_bases) % 3 == 0
                and translation != protein
                and "*" not in protein,
            )


def build_seed_table(data):
    kmers = [
        (chrom, n + 1, bases[n : n + 19])
        for chrom, bases in data.upper.items()
        for n in range(len(bases) - 18)
    ]
    counts = Counter(kmer for _, _, kmer in kmers)
    for chrom, pos, kmer in kmers:
        if set(kmer) <= set("ACGT") and counts[kmer] <= 500:
            yield Row(chrom=chrom, pos=pos, kmer=kmer, occurrences=counts[kmer])
