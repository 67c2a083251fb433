"""Alignment-free variant validation using bubbles: well-supported k-mer paths that leave and rejoin the reference."""

from collections import Counter
from itertools import chain, combinations

from tests.naive.common import Row, grouped

KMER_SIZE = 25


def extract_kmers(bases):
    return [bases[i : i + KMER_SIZE] for i in range(len(bases) - KMER_SIZE + 1)]


def count_kmers_by_sample(alignments):
    """Count the primary reads containing each k-mer per sample, excluding QC-failed and duplicate reads."""
    valid_reads = (
        row
        for row in alignments
        if row.bases and not row.flag & (256 | 512 | 1024 | 2048)
    )
    by_sample = grouped(valid_reads, "sample_name").items()
    return {
        sample: Counter(
            kmer for row in rows for kmer in set(extract_kmers(row.bases.upper()))
        )
        for sample, rows in by_sample
    }


def find_bubbles(data, counts_by_sample):
    ref_index = {}
    for chrom, contig in data.upper.items():
        for offset, kmer in enumerate(extract_kmers(contig)):
            ref_index[kmer] = None if kmer in ref_index else (chrom, offset)
    for sample, counts in counts_by_sample.items():
        stack = [kmer for kmer in counts if counts[kmer] >= 8 and ref_index.get(kmer)]
        while stack:
            path = stack.pop()
            (chrom, start), anchor_count = (
                ref_index[path[:KMER_SIZE]],
                counts[path[:KMER_SIZE]],
            )
            for kmer in (path[1 - KMER_SIZE :] + base for base in "ACGT"):
                if counts[kmer] < max(8, anchor_count / 4) or kmer in path:
                    continue
                if kmer not in ref_index:
                    stack.append(path + kmer[-1])
                elif (
                    len(path) > KMER_SIZE
                    and ref_index[kmer]
                    and ref_index[kmer][0] == chrom
                ):
                    low = min(start, ref_index[kmer][1])
                    high = max(start, ref_index[kmer][1]) + KMER_SIZE
                    contig, bases = data.upper[chrom], path + kmer[-1]
                    if "N" not in contig[low:high] and data.core[chrom] >= set(
                        range(low + 1, high + 1)
                    ):
                        yield Row(
                            sample_name=sample,
                            chrom=chrom,
                            span=(low, high),
                            bases=bases,
                            growth=len(bases) - KMER_SIZE - ref_index[kmer][1] + start,
                            least=min(map(counts.get, extract_kmers(bases))),
                            first=anchor_count,
                            unchanged=counts[contig[start + 1 : start + 1 + KMER_SIZE]],
                        )


def enumerate_haplotypes(contig, variants, span, reach=60):
    """Yield (variants, haplotype, variant spans in the haplotype) for non-overlapping variant subsets near a span."""
    nearby = [
        row
        for row in variants
        if row.pos - reach < span[1] and span[0] < row.pos + len(row.ref_allele) + reach
    ]
    nearby.sort(key=lambda row: (row.pos, len(row.ref_allele) + len(row.alt_allele)))
    sizes = (
        range(1, len(nearby) + 1)
        if len(nearby) <= 14
        else [*range(1, 5), *range(len(nearby) - 4, len(nearby) + 1)]
    )
    for subset in chain.from_iterable(combinations(nearby, size) for size in sizes):
        haplotype = ""
        end = max(min(span[0], subset[0].pos) - reach, 0)
        spans = []
        for row in subset:
            # An indel's first base is only an anchor, and the previous variant may already have replaced it.
            anchor_overlap = int(
                row.pos == end and row.ref_allele[0] == row.alt_allele[0]
            )
            if row.pos + anchor_overlap <= end:
                break
            haplotype += contig[end : row.pos - 1] + row.alt_allele[anchor_overlap:]
            spans.append((len(haplotype) - len(row.alt_allele), len(haplotype)))
            end = row.pos - 1 + len(row.ref_allele)
        else:
            yield subset, haplotype + contig[end : max(end, span[1]) + reach], spans


def evaluate_calls(data, alignments, calls):
    """Check variant calls against k-mer evidence and return a list of (passed, record) pairs for each check.

    `long` and `short` check that the calls reproduce each bubble, split by whether its length change exceeds 15 bp.
    `frequency` checks that allele frequencies agree with k-mer counts.
    `borne_out` checks that calls with an alt depth above 7 have k-mer support.
    """
    counts_by_sample = count_kmers_by_sample(alignments)
    by_contig = grouped(calls, "sample_name", "chrom")
    results = Row(long=[], short=[], frequency=[], borne_out=[])
    for bubble in find_bubbles(data, counts_by_sample):
        haplotypes = enumerate_haplotypes(
            data.upper[bubble.chrom],
            by_contig[bubble.sample_name, bubble.chrom],
            bubble.span,
        )
        matching_calls = next(
            (subset for subset, seq, _ in haplotypes if bubble.bases in seq), None
        )
        results["long" if abs(bubble.growth) > 15 else "short"].append(
            (bool(matching_calls), bubble)
        )
        if matching_calls and bubble.least + bubble.unchanged >= 0.8 * bubble.first:
            frequency = min(row.alt_allele_freq for row in matching_calls)
            results.frequency.append(
                (abs(frequency - bubble.least / bubble.first) <= 0.25, bubble)
            )
    for row in (row for row in calls if row.alt_depth > 7):
        counts, span = counts_by_sample[row.sample_name], (
            row.pos,
            row.pos + len(row.ref_allele),
        )
        haplotypes = enumerate_haplotypes(
            data.upper[row.chrom], by_contig[row.sample_name, row.chrom], span, reach=40
        )
        candidates = (
            (seq, spans[subset.index(row)])
            for subset, seq, spans in haplotypes
            if row in subset
        )
        kmer_lists = (
            extract_kmers(seq[max(start - KMER_SIZE + 1, 0) : end + KMER_SIZE - 1])
            for seq, (start, end) in candidates
        )
        results.borne_out.append(
            (
                any(
                    all(counts[kmer] or "N" in kmer for kmer in kmers)
                    for kmers in kmer_lists
                ),
                row,
            )
        )
    return results
