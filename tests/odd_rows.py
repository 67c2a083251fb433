"""Edge-case rows for every table. All data, including the corrupted lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.naive.common import genotypes_of, reverse_complement

CONTIG = "odd_main"
SAMPLES = ("007", " Zoë a.b/c=d%41*", "")
START = datetime(2024, 4, 20, 23, 30, tzinfo=UTC)


def random_bases(rng, count):
    return "".join(rng.choices("ACGT", k=count))


class EdgeCaseRowBuilder:
    """Builds each table's edge-case rows from a single seed, using dedicated contigs and file names."""

    def __init__(self, cohort_samples, seed=1):
        self.rng = random.Random(seed)
        self.cohort_samples = cohort_samples
        main_sequence = (
            self.bases(2300)
            + "NNNN"
            + self.bases(200).lower()
            + "at" * 900
            + self.bases(400)
            + "A" * 30
            + self.bases(66)
        )
        self.contigs = {
            "odd_z": "GGCATATATGCC",
            CONTIG: main_sequence,
            "odd_é": "AAAAAC" + self.bases(54),
        }
        self.main = main_sequence.upper()

    def bases(self, count):
        return random_bases(self.rng, count)

    def maybe(self, value, probability=0.9):
        return value if self.rng.random() < probability else None

    def genome(self):
        for chrom, bases in self.contigs.items():
            start = 0
            for width in (7, 1, 2500, 3, 500, 11, 4000):
                if bases[start:]:
                    yield {
                        "chrom": chrom,
                        "start_pos": start,
                        "bases": bases[start : start + width],
                    }
                start += width

    def gff_lines(self):
        def format_line(
            feature_type,
            start,
            end,
            attributes,
            strand="+",
            chrom=CONTIG,
            score=".",
            phase=".",
        ):
            return "\t".join(
                map(
                    str,
                    (
                        chrom,
                        "test",
                        feature_type,
                        start,
                        end,
                        score,
                        strand,
                        phase,
                        attributes,
                    ),
                )
            )

        lines = [
            "##gff-version 3",
            "",
            f"{CONTIG}\tshort line",
            "#" + format_line("gene", 1, 5, "ID=commented"),
            format_line("gene", 9, 5, "ID=reversed"),
            format_line("gene", 0, 5, "ID=zero"),
            format_line("gene", 1, 5, "ID=x") + "\ttenth",
            format_line(
                "region",
                1,
                9,
                "note=a protein_coding_gene;flag;=v;Name=a+b%2Bc%zz%;Name=second;description=%C3%A9%FF=",
                "?",
                score="1e3",
            ),
            format_line("region", "007", 9, ".", score="1e999", phase="3"),
            format_line("exon", 1, 9, "Parent=nobody"),
            format_line("mRNA", 1, 70, "ID=over%2Chang", chrom="odd_é"),
            format_line(
                "CDS", 4, 70, "Parent=over%2Chang,t0", chrom="odd_é", phase="0"
            ),
            format_line("mRNA", 1, 70, "ID=lost;Parent=absent", chrom="odd_unknown"),
            format_line("CDS", 4, 60, "Parent=lost", chrom="odd_unknown"),
        ]
        start_codon_positions = [
            n + 1 for n in range(100, 700) if self.main.startswith("ATG", n)
        ]
        for n in range(14):
            strand, coding_start = self.rng.choice("+-."), self.rng.choice(
                start_codon_positions
            )
            exons, start = [], coding_start - self.rng.choice((0, 4, 20))
            for _ in range(self.rng.randint(1, 4)):
                exons.append((start, start + self.rng.choice((0, 1, 25, 40, 61))))
                start = exons[-1][1] + self.rng.choice((0, 1, 2, 4, 9, 30, 31))
            coding_end = exons[-1][1] - self.rng.choice((0, 5, 35))
            cds = [
                (max(start, coding_start), min(end, coding_end)) for start, end in exons
            ]
            lines += [
                format_line("exon", *span, f"Parent=t{n}", strand)
                for span in exons
                if n % 5 != 1 and self.maybe(span)
            ]
            lines += [
                format_line("CDS", *span, f"ID=c{n};Parent=t{n}", strand)
                for span in cds
                if n % 5 != 2 and self.maybe(span)
            ] * 2
            lines.append(
                format_line(
                    "mRNA",
                    exons[0][0] - n % 2 * 3,
                    exons[-1][1],
                    f"ID=t{n};Parent=g{n // 2},other",
                    strand,
                )
            )
            lines.append(
                format_line(
                    "protein_coding_gene",
                    exons[0][0],
                    exons[-1][1],
                    f"ID=g{n // 2};Name=G%3B|{n}",
                    strand,
                )
            )
        return [{"line_text": line} for line in lines]

    def fasta_lines(self):
        files = {
            "odd.fa": [
                "before any header",
                ">",
                ">a\tb  c \r",
                "ac gt\r",
                "",
                "N*",
                "> spaced",
                ">a",
                "tt",
            ],
            "cds.fa": [">t0", "acg", ">t0 again", "TTT"],
            "protein.fa": [">t11-p1", "M*", ">t1-p11-p1", "M", ">t3-p1", "M"],
        }
        return [
            {"file_name": name, "line_text": line}
            for name, lines in files.items()
            for line in lines
        ]

    def bed_lines(self):
        core = [
            (CONTIG, 0, 40),
            (CONTIG, 1900, 2048),
            (CONTIG, 2048, 2100),
            (CONTIG, 1990, 2010),
            (CONTIG, 2101, 2400),
        ]
        core += [
            (CONTIG, 4000, 10**17),
            ("odd_z", 5, 6),
            ("odd_z", 40, 50),
            ("odd_unknown", 0, 50),
        ]
        chain = [
            ("chain", n * 50_000, (n + 1) * 50_000 - (n == 3)) for n in range(7)
        ] + [("chain", 2**40, 2**40 + 5)]
        files = {
            "core.bed": [
                "track name=odd",
                "",
                "#a\t1\t2",
                "a 1 2",
                "a\t5\t5",
                "a\t-1\t5",
                *core,
                *core[:2],
            ],
            "chain.bed": [
                *chain,
                ("chain", 65_536, 65_540, "", "", "x"),
                ("track", 1, 2, "."),
            ],
            "markers.bed": [(CONTIG, 1950, 2150, *".....", ".", "x=1;ID=m%201;ID=m2")]
            * 2
            + [(CONTIG, 2040, 2044), (CONTIG, 4090, 4900), ("odd_unknown", 0, 9)],
        }
        for name, lines in files.items():
            for line in lines:
                yield {
                    "file_name": name,
                    "line_text": (
                        line if isinstance(line, str) else "\t".join(map(str, line))
                    ),
                }

    def quals(self, count):
        return "".join(
            self.rng.choices(
                "@F~5/+#!",
                self.rng.choice(((9, 60, 1, 2, 2, 1, 1, 1), (1, 3, 1, 1, 2, 2, 3, 1))),
                k=count,
            )
        )

    def raw_reads(self):
        reads = []
        for n in range(120):
            start = self.rng.randrange(2000)
            insert_size = self.rng.choice((20, 29, 30, 45, 60, 61, 200))
            fragment = self.main[start : start + insert_size]
            for mate, strand, adapter in (1, fragment, "AGATCGGAAGAGC"), (
                2,
                reverse_complement(fragment),
                "CTGTCTCTTATAC",
            ):
                bases = (strand + adapter + self.bases(60))[
                    : self.rng.choice((60, 60, 60, 75, 35, 4, 3))
                ]
                error_rate = self.rng.choice((0, 0, 0.05, 0.15))
                bases = "".join(
                    (
                        self.rng.choice("NNnacgt")
                        if self.rng.random() < error_rate
                        else base
                    )
                    for base in bases
                )
                reads.append(
                    (SAMPLES[n % 2], f"pair {n}/1", mate, bases, self.quals(len(bases)))
                )
        malformed_reads = [
            ("", ""),
            (None, "F"),
            ("A", None),
            ("AC", "F"),
            ("AX", "FF"),
            ("AC", "F "),
            ("AC", "Fé"),
            ("ACGT", "@@@@"),
        ]
        reads += [
            (SAMPLES[2], f"@broken{n // 2}", n % 2 + 1, *read)
            for n, read in enumerate(malformed_reads)
        ]
        for n, read in enumerate(reads):
            row = dict(
                zip(("sample_name", "read_name", "mate", "bases", "quals"), read),
                sequenced_at=START + timedelta(minutes=n),
            )
            yield from [row] * (
                1
                if read[0] == SAMPLES[2]
                else self.rng.choice((0, 1, 1, 1, 1, 1, 1, 1, 2, 3))
            )

    def alignment(self, sample, name, flag, pos, cigar_ops, haplotype=0, **overrides):
        bases, ref_offset = "", pos - 1
        for length, op in cigar_ops:
            if op in "M=X":
                ref_bases = self.main[ref_offset : ref_offset + length].ljust(
                    length, "A"
                )
                bases += "".join(
                    (
                        "CGTAA"["ACGTN".index(b)]
                        if (ref_offset + n) % 46 == 23 * haplotype
                        else b
                    )
                    for n, b in enumerate(ref_bases)
                )
            bases += self.bases(length) if op in "IS" else ""
            ref_offset += length if op in "MDN=X" else 0
        row = {
            "sample_name": sample,
            "read_name": name,
            "flag": flag,
            "chrom": CONTIG,
            "pos": pos,
            "tlen": 0,
        }
        row |= {
            "mapq": self.rng.choice((60, 60, 60, 37, 20, 19, 4)),
            "cigar": "".join(f"{length}{op}" for length, op in cigar_ops),
        }
        noisy_bases = "".join(
            self.rng.choice("acgtN") if self.rng.random() < 0.02 else base
            for base in bases
        )
        return row | {"bases": noisy_bases, "quals": self.quals(len(bases))} | overrides

    def operations(self):
        cigar_ops = [(self.rng.randint(1, 40), self.rng.choice("MM=X"))]
        for _ in range(self.rng.choice((0, 0, 1, 2))):
            cigar_ops += [
                (self.rng.choice((1, 1, 2, 70)), op)
                for op in self.rng.choice(("I", "D", "N", "ID", "DI", "PI", ""))
            ]
            cigar_ops += [(self.rng.randint(1, 40), "M")] * (self.rng.random() < 0.9)
        return (
            self.rng.choice(([], [], [(3, "S")], [(2, "H"), (1, "S")]))
            + cigar_ops
            + self.rng.choice(([], [], [(4, "S"), (2, "H")], [(5, "H")]))
        )

    def alignments(self):
        for n in range(420):
            sample = self.rng.choice(SAMPLES[:2])
            start = self.rng.choice((1, 1930, 1990, 2030, 2070, 2260, 4060, 4750))
            for mate_bit, non_primary_flags in [
                (64, 0),
                (128, 0),
                (64, self.rng.choice((256, 2048, 2304))),
            ][: self.rng.choice((1, 2, 2, 2, 2, 3))]:
                random_flags = sum(
                    bit
                    for bit, probability in {
                        1: 0.95,
                        2: 0.7,
                        4: 0.04,
                        8: 0.1,
                        16: 0.5,
                        32: 0.5,
                        512: 0.04,
                        1024: 0.04,
                    }.items()
                    if self.maybe(1, probability)
                )
                row = self.alignment(
                    sample,
                    f"@r{n}",
                    mate_bit | non_primary_flags | random_flags,
                    start + self.rng.randrange(60),
                    self.operations(),
                    n % 2,
                )
                row |= {
                    "mate_chrom": self.rng.choice((CONTIG, CONTIG, "odd_z", None)),
                    "mate_pos": self.maybe(start),
                }
                row |= {
                    "tlen": self.rng.choice((0, 200, -200, 201, 230, -260, 300_000)),
                    "aux_tags": self.maybe(["RG:Z:old", "MC:Z:1M", "XA:Z:a b"]),
                }
                row["chrom"] = self.maybe(CONTIG, 0.97) or "odd_unknown"
                yield row | {
                    name: self.maybe(row[name], 0.98)
                    for name in ("chrom", "pos", "cigar", "bases", "quals")
                }
        cluster_coords = {
            (self.rng.randrange(900), self.rng.randrange(900)) for _ in range(60)
        }
        cluster_coords |= {(51_000 + 100 * n, 51_500 + 37 * n) for n in range(16)} | {
            (10**17 + 90 * n, 5) for n in range(3)
        }
        for x, y in sorted(cluster_coords):
            name = f"I:1:F:1:{self.rng.choice((1, 1, 1, 2)) if x < 900 else 1}:{x}:{y}"
            yield self.alignment(
                SAMPLES[0],
                name,
                99,
                *self.rng.choice(((300, [(20, "M")]), (302, [(2, "S"), (18, "M")]))),
                quals="F" * 20,
            )
            if x > 900 or self.maybe(name):
                yield self.alignment(
                    SAMPLES[0],
                    name,
                    147,
                    400,
                    [(20, "M")],
                    quals=self.rng.choice("F5") * 20,
                )
        yield self.alignment(
            SAMPLES[2], "failed", 4 | 512, 5, [(5, "M")]
        ) | dict.fromkeys(("chrom", "pos", "cigar"))

    def likelihoods(self, num_alleles, called_gt):
        pl = [
            0 if genotype == called_gt else self.rng.choice((0, 3, 20, 45, 300, 9000))
            for genotype in genotypes_of(num_alleles)
        ]
        pl_offset = self.rng.choice((0, 0, 0, 50_000))
        return {
            "ad": self.maybe(
                [self.rng.choice((0, 1, 15, 79, 2999)) for _ in range(num_alleles)]
            ),
            "pl": self.maybe([value + pl_offset for value in pl]),
        }

    def gvcf_records(self):
        for _ in range(260):
            pos = self.rng.randrange(2030, 2110)
            row = {"alt_alleles": ["<NON_REF>"], "gt": "0/0", "min_dp": self.maybe(4)}
            ref, end_pos = self.main[pos - 1], pos + self.rng.choice((0, 3, 12, 700))
            row |= self.likelihoods(2, (0, 0)) | {"ad": None}
            if self.maybe(True, 0.6):
                ref = self.main[pos - 1 : pos + self.rng.choice((0, 0, 1, 3))]
                alts = list(
                    dict.fromkeys(
                        alt
                        for alt in (
                            self.bases(1),
                            ref[0] + "TT",
                            self.bases(1) + ref[1:],
                        )
                        if alt != ref
                    )
                )[: self.rng.randint(1, 3)]
                called_gt = self.rng.choice(genotypes_of(len(alts) + 1))
                end_pos = pos + len(ref) - 1
                row = {
                    "alt_alleles": [*alts, "<NON_REF>"],
                    "gt": "{}/{}".format(*called_gt),
                } | self.likelihoods(len(alts) + 2, called_gt)
            called_at = START + timedelta(days=self.rng.choice((0, 5, 20)))
            yield row | {
                "sample_name": self.rng.choice(SAMPLES),
                "chrom": CONTIG,
                "pos": pos,
                "end_pos": end_pos,
                "ref_allele": ref,
                "dp": self.maybe(9),
                "called_at": called_at,
            }

    def sites(self):
        yield from [
            ("odd_z", 7, "TAT", ["T"]),
            ("odd_z", 9, "T", ["TAT"]),
            ("odd_z", 3, "CAT", ["CGT", "cat"]),
            ("odd_z", 12, "CC", ["C"]),
        ]
        yield from [
            ("odd_é", 4, "AA", ["A", "AAA", "<DEL>"]),
            ("odd_unknown", 5, "AA", ["A"]),
            (CONTIG, 4301, "ATA", ["A", "ATATA", "*"]),
        ]
        for _ in range(330):
            pos = self.rng.choice(
                (self.rng.randrange(80, 900), self.rng.randrange(80, 900), 555)
            )
            ref = self.main[
                pos - 1 : pos + self.rng.choice((0, 0, 0, 0, 1, 2, 3, 6, 45))
            ]
            candidate_alts = (
                self.bases(len(ref)),
                self.bases(len(ref)),
                ref[0],
                ref + ref[-3:],
                ref + self.bases(3),
                self.bases(2),
                "N",
                "*",
            )
            alts = [
                self.rng.choice(candidate_alts)
                for _ in range(self.rng.choice((1, 1, 1, 2, 3)))
            ]
            yield CONTIG, pos, self.rng.choice(
                (ref,) * 12 + (ref.lower(), self.bases(len(ref)))
            ), alts

    def info(self, num_alts):
        allele_counts = ",".join(
            self.rng.choice("1111111120.") for _ in range(num_alts)
        )
        entries = [f"AC={allele_counts}", "AF=0.5,1e-2,x", "MLEAC=7", "DB", "XQD=0"]
        options_by_key = {
            "DP": (0, 1, 80),
            "QD": (1.99, 2, 25),
            "FS": (60, 200, "2.5e2"),
            "MQ": (39, 60),
            "SOR": (3, 3.1),
            "ReadPosRankSum": (-21, "-8.", "+.5"),
        }
        entries += [
            f"{key}={self.rng.choice((*options, options[1], options[1], '.', 'NaN'))}"
            for key, options in options_by_key.items()
        ]
        return self.maybe(
            ";".join([*self.rng.sample(entries, len(entries)), "QD=0"]), 0.97
        )

    def cohort_variants(self):
        for chrom, pos, ref, alts in self.sites():
            genotypes = []
            for name in self.rng.sample(self.cohort_samples, len(self.cohort_samples)):
                called_gt = (
                    self.rng.choice(genotypes_of(len(alts) + 1))
                    if self.maybe(True, 0.1)
                    else (0, 0)
                )
                gt = self.rng.choice(
                    ("{0}/{1}", "{0}/{1}", "{1}|{0}", "./{1}", "./.")
                ).format(*called_gt)
                genotypes.append(
                    {
                        "sample_name": name,
                        "gt": self.maybe(gt),
                        "dp": self.maybe(pos % 50),
                    }
                    | self.likelihoods(len(alts) + 1, called_gt)
                )
            yield {
                "chrom": chrom,
                "pos": pos,
                "ref_allele": ref,
                "alt_alleles": alts,
                "qual": self.rng.choice((None, 29.99, 30.0, 500.5, 500.5, 1e9)),
                "filters": self.rng.choice((None,) * 8 + (".", "PASS", "z;QD2;PASS")),
                "info": self.info(len(alts)),
                "genotypes": genotypes,
            }

    def known_sites(self):
        for chrom, pos, ref, alts in list(self.sites())[:40] * 2:
            yield {
                "chrom": chrom,
                "pos": pos,
                "ref_allele": ref,
                "alt_alleles": alts,
                "filters": self.rng.choice((None, ".", "PASS", "Low")),
            }

    def vcf_lines(self):
        lines = [
            "##fileformat=VCFv4.2",
            "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT 007 b.c",
            "",
            "odd_z 7 . T . . . . GT 0/0 .",
            "odd_z 7 id TAT T,TCT,* 1e3 a;b DB;QD=x;QD=3;VQSLOD=-2 PL:GT:AD 1,.,x:2|3:4,5 :./1",
            "odd_z 9 . T TAT,C 5. . VQSLOD=-2.01;ANN=TAT|x&y|HIGH|||||||||||||W,C|z DP:GT:PS:GQ 7:1/2:9:-1 7.5",
            "odd_z 03 . CA TG NaN PASS VQSLOD=0;XANN=1;ANN=. GT:AD 1:. 0/1:",
            "odd_z 3 . c t 9 PASS VQSLOD=-0.0;ANN=a,,b" + "|p" * 20 + " GT 1/1 0/1",
            "odd_z 3 . C A 9 . VQSLOD=-1e-3;ANN= GT 1/1 0/1",
            "odd_z x . C T 9 PASS . GT 1/1 0/1",
            "odd_z 3 . C T 9 PASS . GT 1/1",
        ]
        return [
            {"file_name": "odd é.vcf", "line_text": line.replace(" ", "\t")}
            for line in lines + lines[4:6]
        ]

    def wide_lines(self):
        site_columns = "CHROM POS REF ALT TYPE Allele Annotation Annotation_Impact Gene_Name Gene_ID Feature_Type Feature_ID"
        site_columns += " Transcript_BioType Rank HGVS.c HGVS.p cDNA.pos CDS.pos AA.pos Distance Errors"
        allele_depths = [
            "15,1",
            "4,9,6",
            "7",
            "0,0",
            "12,0",
            "2999,1",
            "1999,1",
            "1998,1",
            "79,1",
            "1,1999",
            "NA",
            "",
            "3,.",
            "3,",
            "03,05",
        ]
        for file_name, samples in ("odd_a.tsv", SAMPLES), (
            "odd_b.tsv",
            SAMPLES[::-1][:2],
        ):
            header = site_columns.split() + [
                f"{sample}.{key}"
                for sample in samples
                for key in "GT AD DP GQ PGT PID PL PS".split()
            ]
            lines = [header, [""], header, [CONTIG, "2041"]]
            for _ in range(25):
                effect_fields = [
                    "T",
                    "missense_variant",
                    self.rng.choice(("HIGH", "MODERATE", "LOW")),
                    "",
                    self.rng.choice(("NA", "g1", "g2")),
                ]
                sample_fields = [
                    value
                    for _ in samples
                    for value in (
                        "A/T",
                        self.rng.choice(allele_depths),
                        "x",
                        "09",
                        "NA",
                        "",
                        "1,NA,3",
                        "5",
                    )
                ]
                locus = [
                    CONTIG,
                    self.rng.choice(
                        ("1950", "1951", "2041", "02041", "2150", "2151", "1.5")
                    ),
                ]
                lines.append(
                    [
                        *locus,
                        "A",
                        self.rng.choice(("T", "NA", "T,G")),
                        "SNP",
                        *effect_fields,
                        *["NA"] * 11,
                        *sample_fields,
                    ]
                )
            yield from (
                {"file_name": file_name, "line_text": "\t".join(fields)}
                for fields in lines
            )

    def project_files(self):
        report = "9 + 1 primary mapped\r\n5000000000 + 1 in total\r\n2 + 0 duplicates\r\n7 + 1 mapped (1%)\r\n8 + 0 mapped"
        fastq_stems = "_R1 ö.x_R1 ö.x_R2 lone_R2 sub/a_R1".split()
        fastq_stems += ".hid_S1_L1_R1_1 q_S1_L1_R1_1 q_S1_L2_R1_1 q_S1_L1_R2_1 ö.x_S_L_R1_1 w_x_y_z".split()
        files = dict.fromkeys(
            [
                *(f"fastq/{stem}.fastq.gz" for stem in fastq_stems),
                "fastq/up_R1.FASTQ.GZ",
                "xfastq/a_R1.fastq.gz",
            ]
        )
        files |= dict.fromkeys(
            f"gvcf/{stem}.vcf.gz" for stem in ("", "ö.x", "ö", "ö.g", "ö-", "sub/a")
        )
        flagstat_reports = {
            "good": report,
            "cut": report[:50],
            "none": None,
            "sub/a": report,
            "indented": report.replace("\n2", "\n 2"),
        }
        files |= {
            f"flagstat/{name}.bam.flagstat.txt": text
            for name, text in flagstat_reports.items()
        }
        return [
            {
                "file_path": path,
                "size_bytes": 2**33,
                "modified_at": START,
                "file_text": text,
            }
            for path, text in files.items()
        ]

    def clipped_alignments(self):
        return self.alignments()
