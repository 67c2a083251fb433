"""Batched top-k retrieval within one shard, using best-first search over document intervals.

A sparse table (Bender and Farach-Colton, "The LCA Problem Revisited", 2000) gives the maximum impact in
any range of a posting list in constant time. Summing these over a query's lists gives an upper bound on
the score of every document in an interval. The intervals with the highest bounds are split at their
maximum-impact document, which is scored. An interval is pruned when its bound cannot reach the top k.
"""

from dataclasses import dataclass

import numpy as np

from varloom.functions.vectorized import expand_counts

# All queries advance in lockstep. Each iteration splits the top 1 / _SPLIT_DIVISOR of each query's intervals.
_SPLIT_DIVISOR = 3


class PostingLists:
    """Concatenated posting lists, each with ascending ids in `documents` and their positive `impacts`."""

    def __init__(self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self.bounds = np.cumulative_sum(sizes, include_initial=True)
        self.documents, self.impacts = documents, impacts
        self._keys = np.repeat(np.arange(len(sizes)) << 32, sizes) | documents
        # Break ties between equal impacts randomly so that intervals tend to split near the middle.
        permutation = np.random.default_rng(0).permutation(len(impacts))
        self._by_rank = permutation[np.argsort(impacts[permutation], kind="stable")]
        # The sparse tables of all lists share one array. Entries that cross a list boundary are never read.
        self._table = np.zeros(
            (int(sizes.max()).bit_length(), len(impacts)), dtype=np.int32
        )
        self._table[0, self._by_rank] = np.arange(len(impacts))
        for level, maxima in enumerate(self._table[:-1]):
            np.maximum(
                maxima[: -1 << level],
                maxima[1 << level :],
                out=self._table[level + 1, : -1 << level],
            )

    def peaks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the index of the maximum-impact posting in each non-empty range."""
        levels = np.frexp(ends - starts)[1] - 1
        return self._by_rank[
            np.maximum(
                self._table[levels, starts], self._table[levels, ends - (1 << levels)]
            )
        ]

    def seek(
        self, postings: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's insertion point in the given posting's list, and whether it is present."""
        keys = self._keys[postings] >> 32 << 32 | documents
        positions = np.searchsorted(self._keys, keys)
        return positions, self._keys.take(positions, mode="clip") == keys


@dataclass(frozen=True)
class _Intervals:
    """Batch of intervals, each with a query, first document, score upper bound, pivot and number of `ranges`.

    A range holds the start and end offsets of one list's postings in the interval, and the query term frequency.
    """

    query: np.ndarray
    start: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    size: np.ndarray
    ranges: np.ndarray

    @classmethod
    def of(
        cls,
        posting_lists: PostingLists,
        query: np.ndarray,
        interval_ids: np.ndarray,
        ranges: np.ndarray,
    ) -> "_Intervals":
        """Build intervals from ranges sorted by `interval_ids`, dropping empty ranges and intervals."""
        is_nonempty = ranges[0] < ranges[1]
        interval_ids = interval_ids[is_nonempty]
        ranges = ranges.compress(is_nonempty, axis=1)
        offsets = np.flatnonzero(np.diff(interval_ids, prepend=-1))
        max_postings = posting_lists.peaks(*ranges[:2])
        size = np.diff(offsets, append=len(interval_ids))
        term_bounds = posting_lists.impacts[max_postings] * ranges[2]
        is_max = term_bounds == np.repeat(
            np.maximum.reduceat(term_bounds, offsets), size
        )
        pivot = np.maximum.reduceat(
            posting_lists.documents[max_postings] * is_max, offsets
        )
        start = np.minimum.reduceat(posting_lists.documents[ranges[0]], offsets)
        return cls(
            query[interval_ids[offsets]],
            start,
            np.add.reduceat(term_bounds, offsets),
            pivot,
            size,
            ranges,
        )

    def where(self, mask: np.ndarray) -> "_Intervals":
        *fields, ranges = vars(self).values()
        return _Intervals(
            *(field[mask] for field in fields),
            ranges.compress(np.repeat(mask, self.size), axis=1)
        )

    def together_with(self, *others: "_Intervals") -> "_Intervals":
        fields = zip(*(vars(batch).values() for batch in (self, *others)))
        return _Intervals(*(np.concatenate(field, axis=-1) for field in fields))

    def split(
        self, posting_lists: PostingLists
    ) -> tuple[np.ndarray, list["_Intervals"]]:
        """Split each interval at its pivot. Return the pivot scores and the left and right subintervals."""
        (starts, ends, term_freqs), interval_ids = self.ranges, np.repeat(
            np.arange(len(self.size)), self.size
        )
        positions, is_present = posting_lists.seek(starts, self.pivot[interval_ids])
        term_scores = (
            posting_lists.impacts.take(positions, mode="clip") * term_freqs * is_present
        )
        subranges = np.stack([starts, positions, term_freqs]), np.stack(
            [positions + is_present, ends, term_freqs]
        )
        scores = np.add.reduceat(term_scores, np.cumsum(self.size) - self.size)
        return scores, [
            _Intervals.of(posting_lists, self.query, interval_ids, ranges)
            for ranges in subranges
        ]


def _ranks(query: np.ndarray, score: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Return each row's 0-based rank within its query, ordered by descending score and then by document id."""
    ranks = np.empty_like(query)
    ranks[np.lexsort((document, -score, query))] = expand_counts(np.bincount(query))[1]
    return ranks


def find_top_documents(
    posting_lists: PostingLists,
    queries: np.ndarray,
    terms: np.ndarray,
    term_freqs: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, int]:
    """Return each query's top `limit` hits as stacked (query, score, document) arrays, and the scored document count.

    `queries` (ascending), `terms` and `term_freqs` are parallel arrays. Ties are broken by lowest document id.
    """
    num_queries = queries[-1] + 1
    full_ranges = np.stack(
        [posting_lists.bounds[terms], posting_lists.bounds[terms + 1], term_freqs]
    )
    frontier = _Intervals.of(
        posting_lists, np.arange(num_queries), queries, full_ranges
    )
    top_k = np.zeros((3, 0), int)
    num_scored = 0
    threshold_score, threshold_document = np.zeros((2, num_queries), dtype=np.int64)

    def exceeds_threshold(
        query: np.ndarray, score: np.ndarray, document: np.ndarray
    ) -> np.ndarray:
        return score + (document < threshold_document[query]) > threshold_score[query]

    def prune(intervals: _Intervals, mask: np.ndarray | bool = True) -> _Intervals:
        return intervals.where(
            exceeds_threshold(intervals.query, intervals.bound, intervals.start) & mask
        )

    while len(frontier.query):
        ranks = _ranks(frontier.query, frontier.bound, frontier.start)
        should_split = (
            ranks * _SPLIT_DIVISOR < np.bincount(frontier.query)[frontier.query]
        )
        selected = frontier.where(should_split)
        scores, subintervals = selected.split(posting_lists)
        candidates = np.stack([selected.query, scores, selected.pivot])
        top_k = np.append(top_k, candidates[:, exceeds_threshold(*candidates)], axis=1)
        num_scored = num_scored + len(scores)
        ranks = _ranks(*top_k)
        queries_at_limit, *thresholds = top_k[:, ranks == limit - 1]
        threshold_score[queries_at_limit], threshold_document[queries_at_limit] = (
            thresholds
        )
        top_k = top_k[:, ranks < limit]
        frontier = prune(frontier, ~should_split).together_with(
            *map(prune, subintervals)
        )
    return top_k, num_scored
