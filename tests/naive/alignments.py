"""Brute-force reference implementations of alignment cleanup, sorting and duplicate marking."""

import math
import re
from functools import cache

from tests.naive.common import Row, grouped, ratio


def is_primary(row):
    return not row.flag & (256 | 2048)


def is_mapped(row):
    return not row.flag & 4 and None not in (row.chrom, row.pos, row.cigar)


@cache
def operations(cigar):
    return [(int(length), op) for length, op in re.findall(r"(\d+)(\D)", cigar)]


def get_end_pos(row):
    return (
        row.pos
        - 1
        + sum(length for length, op in operations(row.cigar) if op in "MDN=X")
    )


def aligned_bases(row):
    """Yield (reference position, 0-based read offset, CIGAR operation index, offset in operation) per aligned base."""
    pos, read_offset = row.pos, 0
    for op_index, (length, op) in enumerate(operations(row.cigar)):
        if op in "M=X":
            yield from ((pos + i, read_offset + i, op_index, i) for i in range(length))
        pos += length if op in "MDN=X" else 0
        read_offset += length if op in "MIS=X" else 0


def score_of(row):
    return sum(ord(char) - 33 for char in row.quals or "" if ord(char) - 33 >= 15)


def with_mates(rows):
    for template in grouped(
        sorted(rows, key=lambda row: row.aln_id), "sample_name", "read_name"
    ).values():
        for row in template:
            mate = next(
                (
                    other
                    for other in template
                    if other is not row and is_primary(other) and is_primary(row)
                ),
                None,
            )
            mapped = mate and is_mapped(mate)
            yield Row(
                row,
                mate_cigar=mate.cigar if mapped else None,
                mate_mapq=mate.mapq if mapped else None,
            ), mate


def fix_mates(data):
    def get_five_prime_pos(row):
        return get_end_pos(row) + 1 if row.flag & 16 else row.pos

    for row, mate in with_mates(data.alignments):
        if not mate:
            yield Row(row, mate_score=None)
            continue
        same_contig = is_mapped(row) and is_mapped(mate) and row.chrom == mate.chrom
        flag = (
            row.flag & ~(8 | 32 | (0 if same_contig else 2))
            | (mate.flag & (4 | 16)) << 1
        )
        tlen = get_five_prime_pos(mate) - get_five_prime_pos(row) if same_contig else 0
        yield Row(
            row,
            flag=flag,
            mate_chrom=mate.chrom,
            mate_pos=mate.pos,
            tlen=tlen,
            mate_score=score_of(mate),
        )


def clean_alignments(data):
    for row in data.alignments:
        mapq = 0 if row.flag & 4 else row.mapq
        cigar = row.cigar
        if (
            is_mapped(row)
            and row.chrom in data.contigs
            and get_end_pos(row) > len(data.contigs[row.chrom])
        ):
            if in_bounds := [
                base
                for base in aligned_bases(row)
                if base[0] <= len(data.contigs[row.chrom])
            ]:
                ops, (_, read_offset, op_index, op_offset) = (
                    operations(row.cigar),
                    in_bounds[-1],
                )
                clip_length = (
                    sum(length for length, op in ops if op in "MIS=X") - read_offset - 1
                )
                clips = [(clip_length, "S")] * (clip_length > 0) + [ops[-1]] * (
                    ops[-1][1] == "H"
                )
                cigar = "".join(
                    f"{n}{op}"
                    for n, op in [
                        *ops[:op_index],
                        (op_offset + 1, ops[op_index][1]),
                        *clips,
                    ]
                )
        yield Row(
            row,
            mapq=mapq,
            cigar=cigar,
            was_changed=(mapq, cigar) != (row.mapq, row.cigar),
        )


def contig_key(data, chrom):
    return (
        (0, list(data.contigs).index(chrom))
        if chrom in data.contigs
        else (2,) if chrom is None else (1, chrom)
    )


def coordinate_key(data, row):
    return (
        contig_key(data, row.chrom),
        row.pos is None,
        row.pos or 0,
        row.flag & 16,
        row.aln_id,
    )


def sort_by_coordinate(data):
    for rows in grouped(data.alignments, "sample_name").values():
        yield from (
            Row(row, sort_rank=n)
            for n, row in enumerate(
                sorted(rows, key=lambda row: coordinate_key(data, row)), 1
            )
        )


def restrict_to_intervals(data):
    for row in filter(is_mapped, data.alignments):
        if overlap := data.core[row.chrom].intersection(
            range(row.pos, get_end_pos(row) + 1)
        ):
            yield Row(row, end_pos=get_end_pos(row), overlap_bases=len(overlap))


def export_sam(data):
    for r in data.alignments:
        tags = [tag for tag in r.aux_tags or [] if not tag.startswith("RG:")] + [
            f"RG:Z:{r.sample_name}"
        ]
        mate_chrom = (
            "="
            if r.mate_chrom is not None and r.mate_chrom == r.chrom
            else r.mate_chrom
        )
        fields = [
            r.read_name,
            r.flag,
            r.chrom,
            r.pos or 0,
            r.mapq,
            r.cigar,
            mate_chrom,
            r.mate_pos or 0,
            r.tlen,
            r.bases,
            r.quals,
        ]
        yield Row(
            r,
            line_text="\t".join(
                "*" if field is None else str(field) for field in fields + tags
            ),
            tag_count=len(tags),
        )


def five_prime_end(row):
    ops = operations(row.cigar)[:: -1 if row.flag & 16 else 1]
    clip_length = sum(
        length
        for i, (length, _) in enumerate(ops)
        if all(op in "SH" for _, op in ops[: i + 1])
    )
    return (
        row.chrom,
        get_end_pos(row) + clip_length if row.flag & 16 else row.pos - clip_length,
        row.flag & 16,
    )


@cache
def templates(data):
    result = []
    for (sample, name), rows in grouped(
        data.alignments, "sample_name", "read_name"
    ).items():
        primary_mapped = [row for row in rows if is_primary(row) and is_mapped(row)]
        ends = tuple(sorted(map(five_prime_end, primary_mapped)))
        score = sum(map(score_of, primary_mapped))
        result.append(
            Row(
                sample_name=sample,
                read_name=name,
                key=(sample, name),
                rows=rows,
                ends=ends,
                score=score,
            )
        )
    return result


def by_score(template):
    return -template.score, template.read_name


def duplicates(data, precedence):
    pair_ends = {
        (t.sample_name, end)
        for t in templates(data)
        if len(t.ends) == 2
        for end in t.ends
    }
    dup_keys = set()
    for (sample, ends), candidates in grouped(
        templates(data), "sample_name", "ends"
    ).items():
        if ends:
            matches_pair_end = len(ends) == 1 and (sample, ends[0]) in pair_ends
            dup_keys.update(
                t.key
                for t in sorted(candidates, key=precedence)[
                    0 if matches_pair_end else 1 :
                ]
            )
    return dup_keys


@cache
def optical_duplicate_clusters(data):
    locations, rows = [], []
    for template in templates(data):
        if len(template.ends) == 2 and (
            match := re.fullmatch(
                r"((?:[^:]*:){5})([0-9]{1,18}):([0-9]{1,18})", template.read_name
            )
        ):
            locations.append(
                Row(template, tile=match[1], x=int(match[2]), y=int(match[3]))
            )
    for unvisited in grouped(locations, "sample_name", "ends", "tile").values():
        while unvisited:
            cluster = [unvisited.pop()]
            for member in cluster:
                near_mask = [
                    abs(other.x - member.x) <= 100 and abs(other.y - member.y) <= 100
                    for other in unvisited
                ]
                cluster += [
                    other for other, is_near in zip(unvisited, near_mask) if is_near
                ]
                unvisited = [
                    other for other, is_near in zip(unvisited, near_mask) if not is_near
                ]
            best_read_name = min(cluster, key=by_score).read_name
            if len(cluster) > 1:
                rows += [
                    Row(
                        t,
                        keeper_name=best_read_name,
                        cluster_size=len(cluster),
                        is_optical=t.read_name != best_read_name,
                    )
                    for t in cluster
                ]
    return rows


def mark_duplicates(data):
    dup_keys = duplicates(data, by_score)
    optical_keys = {t.key for t in optical_duplicate_clusters(data) if t.is_optical}
    for template in templates(data):
        for row in [] if template.key in optical_keys else template.rows:
            yield Row(
                row,
                flag=row.flag & ~1024
                | 1024 * (template.key in dup_keys and is_mapped(row)),
            )


def remove_duplicates(data):
    dup_keys = duplicates(
        data, lambda template: min(row.aln_id for row in template.rows)
    )
    deduplicated = (
        row
        for row in data.alignments
        if (row.sample_name, row.read_name) not in dup_keys
    )
    return [Row(row, flag=row.flag & ~1024) for row, _ in with_mates(deduplicated)]


def estimate_library_size(total_pairs, unique_pairs):
    low, high = unique_pairs, 1e15
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if -mid * math.expm1(-total_pairs / mid) < unique_pairs
            else (low, mid)
        )
    return low


def duplicate_metrics(data):
    dup_keys = duplicates(data, by_score)
    for sample, sample_templates in grouped(templates(data), "sample_name").items():
        singles, pairs = (
            [t.key in dup_keys for t in sample_templates if len(t.ends) == n_ends]
            for n_ends in (1, 2)
        )
        optical_pairs = sum(
            t.is_optical
            for t in optical_duplicate_clusters(data)
            if t.sample_name == sample
        )
        non_optical_pairs = len(pairs) - optical_pairs
        unique_pairs = len(pairs) - sum(pairs)
        yield Row(
            sample_name=sample,
            pairs=len(pairs),
            singles=len(singles),
            duplicate_pairs=sum(pairs),
            duplicate_singles=sum(singles),
            optical_pairs=optical_pairs,
            duplication_rate=ratio(
                sum(singles) + 2 * sum(pairs), len(singles) + 2 * len(pairs)
            ),
            library_size=(
                estimate_library_size(non_optical_pairs, unique_pairs)
                if 0 < unique_pairs < non_optical_pairs
                else None
            ),
        )
