"""Naive aligner that computes the full Smith-Waterman matrix of a read against a contig."""

import numpy as np

from tests.naive.common import reverse_complement


def to_byte_array(bases):
    return np.frombuffer(bases.encode(), dtype=np.uint8)


def best_alignment(read, contig):
    """Return the score and contig end position of the best local alignment."""
    offsets = np.arange(len(contig) + 1, dtype=np.int32)
    scores, insertion_scores, best_scores = np.zeros((3, len(offsets)), dtype=np.int32)
    for base in to_byte_array(read):
        insertion_scores = np.maximum(scores - 6, insertion_scores) - 1
        scores[1:] = np.maximum(
            np.maximum(
                scores[:-1] + np.where(contig == base, 1, -4), insertion_scores[1:]
            ),
            0,
        )
        scores = np.maximum(
            scores, np.maximum.accumulate(scores + offsets) - offsets - 6
        )
        best_scores = np.maximum(best_scores, scores)
    return int(best_scores.max()), int(best_scores.argmax())


def map_read(read, contig):
    """Return the score, strand, end position and mapping quality of a single-end read.

    The suboptimal alignment used for mapping quality must be at another locus or on the opposite strand.
    """
    strands, contig = [read, reverse_complement(read)], to_byte_array(contig).copy()
    alignments = [best_alignment(strand, contig) for strand in strands]
    is_reverse = alignments[1] > alignments[0]
    score, end = alignments[is_reverse]
    contig[max(end - len(read), 0) : end] = 0
    suboptimal_score = max(
        best_alignment(strands[is_reverse], contig)[0], alignments[not is_reverse][0]
    )
    return score, is_reverse, end, min(6 * (score - suboptimal_score), 60)


def gapless_scores(read, windows):
    """Return the read's best ungapped local alignment score for each row of a matrix of read-length windows."""
    prefix_sums = np.cumulative_sum(
        np.where(windows == to_byte_array(read), 1, -4), axis=1, include_initial=True
    )
    return (prefix_sums - np.minimum.accumulate(prefix_sums, axis=1)).max(axis=1)
