"""Validation, trimming and statistics of raw reads."""

import re
from collections import Counter
from datetime import UTC
from fractions import Fraction
from functools import cache

from tests.naive.common import (
    Row,
    grouped,
    round_half_up,
    mean,
    ratio,
    reverse_complement,
)

READ_KEY = ("sample_name", "read_name", "mate")


def get_validation_error(read):
    if read.bases is None or read.quals is None:
        return "truncated"
    if len(read.bases) != len(read.quals):
        return "length_mismatch"
    if re.search("[^ACGTNacgtn]", read.bases):
        return "bad_bases"
    return "bad_quals" if re.search("[^!-~]", read.quals) else None


def decode_qualities(quals):
    return [ord(char) - 33 for char in quals]


def mate_key(read):
    return read.sample_name, read.read_name, 3 - read.mate


@cache
def valid_reads(data):
    deduplicated = {
        key: copies[0] for key, copies in grouped(data.raw_reads, *READ_KEY).items()
    }
    return {
        key: Row(read, bases=read.bases.upper())
        for key, read in deduplicated.items()
        if not get_validation_error(read)
    }


def ingest_fastq(data):
    reads = dict(grouped(data.raw_reads, *READ_KEY))
    for copies in reads.values():
        read = (
            Row(copies[0], bases=None, quals=None)
            if get_validation_error(copies[0]) == "truncated"
            else copies[0]
        )
        has_mate = mate_key(read) in reads and not get_validation_error(
            reads[mate_key(read)][0]
        )
        yield Row(
            read,
            copies=len(copies),
            status=get_validation_error(read) or "ok",
            has_mate=has_mate,
        )


@cache
def fragment_length(first, second):
    for length in range(min(len(first), len(second)), 29, -1):
        if (
            sum(
                a != b or a == "N"
                for a, b in zip(first, reverse_complement(second[:length]))
            )
            <= 5
        ):
            return length
    return None


def reads_with_fragment_length(data):
    reads = valid_reads(data)
    for read in reads.values():
        mates = [reads.get((read.sample_name, read.read_name, mate)) for mate in (1, 2)]
        yield Row(
            read,
            fragment_length=(
                fragment_length(*(mate.bases for mate in mates)) if all(mates) else None
            ),
        )


def detect_adapters(data):
    for (sample, mate), reads in grouped(
        reads_with_fragment_length(data), "sample_name", "mate"
    ).items():
        tails = [
            read.bases[read.fragment_length :][:12]
            for read in reads
            if read.fragment_length
        ]
        counts = Counter(tail for tail in tails if len(tail) == 12 and "N" not in tail)
        support = max(counts.values(), default=0)
        has_min_support = support >= 5 and 5 * support >= counts.total()
        adapter = (
            min(tail for tail in counts if counts[tail] == support)
            if has_min_support
            else None
        )
        yield Row(
            sample_name=sample,
            mate=mate,
            adapter=adapter,
            support=support,
            tail_count=counts.total(),
        )


def cut(read, start, end):
    return Row(read, bases=read.bases[start:end], quals=read.quals[start:end])


def trim_adapters(data):
    adapters = {
        (row.sample_name, row.mate): row.adapter for row in detect_adapters(data)
    }
    for read in reads_with_fragment_length(data):
        adapter = adapters[read.sample_name, read.mate]
        length = len(read.bases)
        rule = "none"
        if read.fragment_length:
            length, rule = read.fragment_length, "overlap"
        elif adapter and adapter in read.bases:
            length = read.bases.index(adapter)
            rule = "adapter"
        yield Row(
            cut(read, 0, length),
            cut_by=rule if length < len(read.bases) else "none",
            raw_quals=read.quals,
        )


def with_pairing(reads):
    passing_keys = {
        tuple(read[key] for key in READ_KEY) for read in reads if not read.status
    }
    return [
        Row(
            read,
            status=read.status
            or ("paired" if mate_key(read) in passing_keys else "unpaired"),
        )
        for read in reads
    ]


@cache
def trim_reads_tail(data):
    trimmed_reads = []
    for read in trim_adapters(data):
        raw_qualities = decode_qualities(read.raw_quals)
        read = cut(
            read,
            0,
            max(
                (
                    end
                    for end in range(4, len(raw_qualities) + 1)
                    if sum(raw_qualities[end - 4 : end]) >= 80
                ),
                default=0,
            ),
        )
        drop_reasons = {
            "low_quality": 5
            * sum(quality < 15 for quality in decode_qualities(read.quals))
            > 2 * len(read.quals),
            "too_many_n": read.bases.count("N") > 5,
            "too_short": len(read.bases) < 15,
        }
        trimmed_reads.append(
            Row(
                read,
                status=next(
                    (reason for reason in drop_reasons if drop_reasons[reason]), None
                ),
            )
        )
    return with_pairing(trimmed_reads)


@cache
def trim_reads_window(data):
    trimmed_reads = []
    for read in valid_reads(data).values():
        qualities = decode_qualities(read.quals)
        passing_offsets = [n for n, quality in enumerate(qualities) if quality >= 3]
        start, end = (
            (passing_offsets[0], passing_offsets[-1] + 1) if passing_offsets else (0, 0)
        )
        failed_window_starts = [
            n for n in range(start, end - 3) if sum(qualities[n : n + 4]) < 60
        ]
        if end - start < 4 or start in failed_window_starts:
            end = start
        elif failed_window_starts:
            end = failed_window_starts[0] + 3
        while end > start and qualities[end - 1] < 15:
            end -= 1
        trimmed_reads.append(
            Row(cut(read, start, end), status="too_short" if end - start < 36 else None)
        )
    return with_pairing(trimmed_reads)


def trim_report(data):
    untrimmed_by_sample = grouped(valid_reads(data).values(), "sample_name")
    for sample, trimmed_reads in grouped(trim_reads_tail(data), "sample_name").items():
        passing_reads = [
            read for read in trimmed_reads if read.status.endswith("paired")
        ]
        for stage, reads, status_counts in (
            "before",
            untrimmed_by_sample[sample],
            Counter(),
        ), ("after", passing_reads, Counter(r.status for r in trimmed_reads)):
            bases, qualities = "".join(read.bases for read in reads), decode_qualities(
                "".join(read.quals for read in reads)
            )
            yield Row(
                {
                    reason: status_counts[reason]
                    for reason in ("low_quality", "too_many_n", "too_short")
                },
                sample_name=sample,
                stage=stage,
                read_count=len(reads),
                base_count=len(bases),
                q20_rate=mean(quality >= 20 for quality in qualities),
                q30_rate=mean(quality >= 30 for quality in qualities),
                gc_rate=ratio(bases.count("G") + bases.count("C"), len(bases)),
            )


def quality_by_cycle(data):
    for (sample, mate), reads in grouped(
        valid_reads(data).values(), "sample_name", "mate"
    ).items():
        for n in range(max(len(read.bases) for read in reads)):
            reads = [read for read in reads if len(read.bases) > n]
            base_counts = Counter(read.bases[n] for read in reads)
            yield Row(
                {f"{base.lower()}_count": base_counts[base] for base in "ACGTN"},
                sample_name=sample,
                mate=mate,
                cycle_no=n + 1,
                base_count=len(reads),
                mean_quality=mean(ord(read.quals[n]) - 33 for read in reads),
            )


def file_stats(reads):
    lengths = [len(read.bases) for read in reads]
    mean_length = round_half_up(Fraction(sum(lengths), len(lengths) or 1), 1)
    return Row(
        num_seqs=len(lengths),
        sum_len=sum(lengths),
        min_len=min(lengths, default=0),
        avg_len=mean_length,
        max_len=max(lengths, default=0),
    )


def aggregate_file_stats(label, files):
    return {
        f"reads_{label}_total": sum(file.num_seqs for file in files),
        f"reads_{label}_len_min": min(file.min_len for file in files),
        f"reads_{label}_len_avg": mean(file.avg_len for file in files),
        f"reads_{label}_len_max": max(file.max_len for file in files),
    }


def sequence_stats(data):
    reads_by_file = grouped(
        (read for read in data.raw_reads if read.bases is not None),
        "sample_name",
        "mate",
    )
    return [
        Row(file_stats(reads), sample_name=sample, mate=mate)
        for (sample, mate), reads in reads_by_file.items()
    ]


def raw_fastq_stats(data):
    return [
        Row(aggregate_file_stats("raw", files), id=sample)
        for sample, files in grouped(sequence_stats(data), "sample_name").items()
    ]


def trimmed_fastq_stats(data):
    for sample, reads in grouped(trim_reads_tail(data), "sample_name").items():
        reads_by_file = grouped(reads, "status", "mate")
        paired, unpaired = (
            [file_stats(reads_by_file[status, mate]) for mate in (1, 2)]
            for status in ("paired", "unpaired")
        )
        yield Row(
            aggregate_file_stats("trim", paired)
            | aggregate_file_stats("unpaired", unpaired),
            id=sample,
        )


def fingerprints(data):
    """Return the read pair fingerprints (first 32 bases of each mate) for each sample."""
    eligible_reads = (
        read for read in valid_reads(data).values() if len(read.bases) >= 32
    )
    pairs = grouped(
        sorted(eligible_reads, key=lambda read: read.mate), "sample_name", "read_name"
    ).values()
    rows = (
        Row(pair[0], fingerprint=pair[0].bases[:32] + pair[1].bases[:32])
        for pair in pairs
        if len(pair) == 2
    )
    return {
        sample: [row.fingerprint for row in sample_rows]
        for sample, sample_rows in grouped(rows, "sample_name").items()
    }


def stream_trim_pairs(data):
    paired = (read for read in trim_reads_window(data) if read.status == "paired")
    for pair in grouped(paired, "sample_name", "read_name").values():
        yield Row(
            pair[0],
            **{
                f"{name}_{read.mate}": read[name]
                for read in pair
                for name in ("bases", "quals")
            },
        )


def stream_run_yield(data):
    deduplicated = (copies[0] for copies in grouped(data.raw_reads, *READ_KEY).values())
    with_run_day = (
        Row(read, run_day=read.sequenced_at.astimezone(UTC).date())
        for read in deduplicated
    )
    for reads in grouped(with_run_day, "sample_name", "run_day").values():
        valid = [read for read in reads if not get_validation_error(read)]
        qualities = decode_qualities("".join(read.quals for read in valid))
        yield Row(
            reads[0],
            valid_reads=len(valid),
            invalid_reads=len(reads) - len(valid),
            base_count=len(qualities),
            q30_bases=sum(quality >= 30 for quality in qualities),
        )
