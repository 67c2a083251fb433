"""Alignment statistics and coverage metrics."""

import math
import statistics
from collections import Counter, defaultdict
from functools import cache

from tests.naive.alignments import aligned_bases, is_mapped, is_primary, operations
from tests.naive.common import Row, grouped, mean, ratio


@cache
def by_sample(data):
    return grouped(data.alignments, "sample_name")


def contig_stats(data):
    for sample, rows in by_sample(data).items():
        counts = Counter(
            (row.chrom if row.chrom in data.contigs else "*", row.flag & 4)
            for row in rows
        )
        for chrom, bases in (data.contigs | {"*": ""}).items():
            yield Row(
                sample_name=sample,
                chrom=chrom,
                contig_length=len(bases),
                mapped_rows=counts[chrom, 0],
                unmapped_rows=counts[chrom, 4],
            )


def filter_by_flags(rows, present=0, absent=0):
    return [
        row for row in rows if row.flag & present == present and not row.flag & absent
    ]


def flag_stats(data):
    for sample, sample_rows in by_sample(data).items():
        for qc_failed, rows in (False, filter_by_flags(sample_rows, absent=512)), (
            True,
            filter_by_flags(sample_rows, 512),
        ):
            primary = filter_by_flags(rows, absent=256 | 2048)
            paired = filter_by_flags(primary, 1)
            interchromosomal = [
                r
                for r in filter_by_flags(paired, absent=12)
                if None not in (r.chrom, r.mate_chrom) and r.chrom != r.mate_chrom
            ]
            categories = {
                "total_rows": rows,
                "primary_rows": primary,
                "secondary_rows": filter_by_flags(rows, 256),
                "supplementary_rows": filter_by_flags(rows, 2048, 256),
                "duplicate_rows": filter_by_flags(rows, 1024),
                "mapped_rows": filter_by_flags(rows, absent=4),
                "primary_duplicates": filter_by_flags(primary, 1024),
                "primary_mapped": filter_by_flags(primary, absent=4),
                "paired": paired,
                "read1": filter_by_flags(paired, 64),
                "read2": filter_by_flags(paired, 128),
                "properly_paired": filter_by_flags(paired, 2, 4),
                "both_mapped": filter_by_flags(paired, absent=12),
                "singletons": filter_by_flags(paired, 8, 4),
                "mate_elsewhere": interchromosomal,
                "mate_elsewhere_q5": [row for row in interchromosomal if row.mapq >= 5],
            }
            yield Row(
                {name: len(members) for name, members in categories.items()},
                sample_name=sample,
                qc_failed=qc_failed,
            )


def mapping_summary(data):
    for sample, rows in by_sample(data).items():
        yield Row(
            sample_id=sample,
            reads_mapped_total=len(filter_by_flags(rows, absent=512 | 4)),
            reads_mapped_duplicates=len(filter_by_flags(rows, 1024, 512)),
            reads_mapped_unmapped=len(filter_by_flags(rows, 4, 512)),
        )


@cache
def alignment_summary(data):
    summaries = []
    for sample, sample_rows in by_sample(data).items():
        for category, mate_flag in ("FIRST", 64), ("SECOND", 128), ("PAIR", 0):
            rows = filter_by_flags(sample_rows, mate_flag, 256 | 512 | 2048)
            mapped = list(filter(is_mapped, rows))
            aligned_pairs = Counter()
            for row in mapped:
                read, contig = (row.bases or "").upper(), data.upper.get(row.chrom, "")
                aligned_pairs.update(
                    read[offset : offset + 1] + contig[pos - 1 : pos]
                    for pos, offset, _, _ in aligned_bases(row)
                )
            valid_pairs = {
                pair: count
                for pair, count in aligned_pairs.items()
                if len(pair) == 2 and set(pair) <= set("ACGT")
            }
            with_mapped_mate = [
                row
                for row in filter_by_flags(mapped, 1, 8)
                if row.mate_chrom is not None
            ]
            summary = Row(
                sample_name=sample,
                category=category,
                total_reads=len(rows),
                aligned_reads=len(mapped),
                hq_reads=sum(row.mapq >= 20 for row in mapped),
                mean_length=mean(
                    len(row.bases) for row in rows if row.bases is not None
                ),
                aligned_bases=aligned_pairs.total(),
                mismatch_rate=ratio(
                    sum(count for (a, b), count in valid_pairs.items() if a != b),
                    sum(valid_pairs.values()),
                ),
                indel_rate=ratio(
                    sum(
                        op in "ID" for row in mapped for _, op in operations(row.cigar)
                    ),
                    aligned_pairs.total(),
                ),
                strand_balance=mean(not row.flag & 16 for row in mapped),
                chimera_rate=mean(
                    row.mate_chrom != row.chrom or abs(row.tlen) > 100_000
                    for row in with_mapped_mate
                ),
            )
            summaries += [summary] if rows else []
    return summaries


def read_length_histogram(data):
    for sample, rows in by_sample(data).items():
        for category, mate_flag in ("FIRST", 64), ("SECOND", 128), ("PAIR", 0):
            length_counts = Counter(
                len(row.bases)
                for row in filter_by_flags(rows, mate_flag, 256 | 512 | 2048)
                if row.bases is not None
            )
            for length, count in length_counts.items():
                yield Row(
                    sample_name=sample,
                    category=category,
                    read_length=length,
                    read_count=count,
                )


def insert_sizes(data):
    for sample, rows in by_sample(data).items():
        sizes_by_orientation = defaultdict(list)
        eligible_rows = [
            row
            for row in filter_by_flags(rows, 1 | 128, 4 | 8 | 1024)
            if is_primary(row) and row.tlen
        ]
        for row in eligible_rows:
            is_inward = row.tlen < 0 if row.flag & 16 else row.tlen > 0
            sizes_by_orientation[
                "TANDEM" if row.flag & 48 in (0, 48) else "FR" if is_inward else "RF"
            ].append(abs(row.tlen))
        for orientation, sizes in sizes_by_orientation.items():
            if 20 * len(sizes) >= len(eligible_rows):
                yield Row(sample_name=sample, orientation=orientation), sizes


def insert_size_histogram(data):
    return [
        Row(group, insert_size=size, pair_count=n)
        for group, sizes in insert_sizes(data)
        for size, n in Counter(sizes).items()
    ]


def insert_size_metrics(data):
    for group, sizes in insert_sizes(data):
        median = statistics.median(sizes)
        deviations = sorted(abs(size - median) for size in sizes)
        mad = statistics.median(deviations)
        inliers = [size for size in sizes if size <= median + 10 * mad]
        ranks = (
            math.ceil(percent * len(sizes) / 100)
            for percent in (10, 20, 30, 40, 50, 60, 70, 80, 90, 95, 99)
        )
        yield Row(
            group,
            pair_count=len(sizes),
            min_size=min(sizes),
            max_size=max(sizes),
            median_size=median,
            mad=mad,
            mode_size=min(statistics.multimode(sizes)),
            mean_size=mean(inliers),
            sd_size=statistics.stdev(inliers) if len(inliers) > 1 else None,
            widths=[2 * math.ceil(deviations[rank - 1]) + 1 for rank in ranks],
        )


def filter_for_coverage(rows):
    return filter(is_mapped, filter_by_flags(rows, absent=256 | 512 | 1024))


@cache
def depths(data):
    return {
        sample: Counter(
            (row.chrom, base[0])
            for row in filter_for_coverage(rows)
            for base in aligned_bases(row)
        )
        for sample, rows in by_sample(data).items()
    }


def depth_per_position(data):
    for sample, coverage in depths(data).items():
        yield from (
            Row(sample_name=sample, chrom=chrom, pos=pos, depth=depth)
            for (chrom, pos), depth in coverage.items()
        )


def core_depths(data):
    for sample, coverage in depths(data).items():
        yield sample, sorted(
            depth for (chrom, pos), depth in coverage.items() if pos in data.core[chrom]
        )


def core_depth_histogram(data):
    return [
        Row(sample_name=sample, depth=depth, positions=n)
        for sample, sample_depths in core_depths(data)
        for depth, n in Counter(sample_depths).items()
    ]


def approx_depth_quantiles(data):
    for sample, sample_depths in core_depths(data):
        for pct in (5, 25, 50, 75, 95, 99) if sample_depths else ():
            yield Row(
                sample_name=sample,
                pct=pct,
                covered_positions=len(sample_depths),
                depth=sample_depths[math.ceil(pct * len(sample_depths) / 100) - 1],
            )


def marker_gene_coverage(data):
    for sample, coverage in depths(data).items():
        for marker in data.markers:
            marker_depths = [
                coverage[marker.chrom, pos]
                for pos in range(marker.start_pos + 1, marker.end_pos + 1)
            ]
            attributes = "".join(marker.fields[9:10]).split(";")
            yield Row(
                {
                    f"breadth_{threshold}": mean(
                        depth >= threshold for depth in marker_depths
                    )
                    for threshold in (1, 5, 10)
                },
                sample_name=sample,
                line_id=marker.line_id,
                gene_id=next(
                    (entry[3:] for entry in attributes if entry.startswith("ID=")), None
                ),
                mean_depth=mean(marker_depths),
                min_depth=min(marker_depths),
                max_depth=max(marker_depths),
            )


def stream_marker_coverage(data):
    rows_by_chrom = grouped(filter_for_coverage(data.alignments), "chrom")
    for marker in data.markers:
        for sample, rows in grouped(rows_by_chrom[marker.chrom], "sample_name").items():
            start, end = marker.start_pos, marker.end_pos
            overlap_lengths = [
                sum(start < base[0] <= end for base in aligned_bases(row))
                for row in rows
            ]
            if total_bases := sum(overlap_lengths):
                yield Row(
                    marker,
                    sample_name=sample,
                    read_count=sum(map(bool, overlap_lengths)),
                    aligned_bases=total_bases,
                    mean_depth=total_bases / (end - start),
                )


def mapping_quality_report(data):
    median_sizes = {
        row.sample_name: row.median_size
        for row in insert_size_metrics(data)
        if row.orientation == "FR"
    }
    mismatch_rates = {
        row.sample_name: row.mismatch_rate
        for row in alignment_summary(data)
        if row.category == "PAIR"
    }
    for sample, rows in by_sample(data).items():
        sample_depths = depths(data)[sample].values()
        yield Row(
            sample_name=sample,
            total_rows=len(rows),
            mapped_rows=len(filter_by_flags(rows, absent=4)),
            duplicate_rows=len(filter_by_flags(rows, 1024)),
            contigs_hit=len(
                {row.chrom for row in filter_by_flags(rows, absent=4)}
                & data.contigs.keys()
            ),
            covered_positions=len(sample_depths),
            mean_depth=mean(sample_depths),
            max_depth=max(sample_depths, default=None),
            median_insert=median_sizes.get(sample),
            mismatch_rate=mismatch_rates.get(sample),
        )
