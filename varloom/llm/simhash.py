"""Near-duplicate detection with SimHash, using a grid range join on per-segment popcounts.

Each fingerprint is embedded as a vector of the set-bit counts of its segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.

The counts cluster around their mean, so a single grid with cells as wide as the search radius would be
heavily skewed. The join instead uses several grids with unit-width cells, each covering about half of
the segments. The grids are chosen so that any two points within the radius share a cell in at least one.
Candidate pairs in a cell are filtered by Manhattan distance, then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from varloom.execution import (
    checkpoint,
    repartition_for_compute,
    join_groups,
    materialize_lookup_table,
    releasing_shuffles,
)
from varloom.functions import derive, aliased_columns
from varloom.llm.rows import KEEP_PRIORITY_SQL, filter_kept_rows, summarize_documents
from varloom.llm.texts import hash_strings, map_texts, split_words
from varloom.operators.components import connected_components

SHINGLE_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_POINTS_PER_BATCH = 1 << 18


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash by bitwise majority vote over the XXH64 hashes of its shingles. Ties give 0."""
    words = split_words(pc.ascii_lower(texts))
    num_windows = max(len(words.owners) - shingle_words + 1, 0)
    space = pa.scalar(" ", words.values.type)
    shingles = pc.binary_join_element_wise(
        *(words.values[i : i + num_windows] for i in range(shingle_words)), space
    )
    within_text = words.owners[:num_windows] == words.owners[shingle_words - 1 :]

    short_text_indices = np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    )
    words_by_text = pa.LargeListArray.from_arrays(
        np.cumulative_sum(words.counts, include_initial=True), words.values
    )
    short_text_shingles = pc.binary_join(words_by_text.take(short_text_indices), space)

    hashes = np.append(
        hash_strings(shingles, SHINGLE_SEED)[within_text],
        hash_strings(short_text_shingles, SHINGLE_SEED),
    )
    text_indices = np.append(
        words.owners[:num_windows][within_text], short_text_indices
    )
    # Deriving the bit counts from per-byte histograms takes 8 passes instead of 64.
    bin_offsets = text_indices * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(votes) > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **options
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, fingerprint (16 hex digits), component_id, kept and text_hash per row.

    Shingles are windows of `shingle_words` words with A-Z lowercased; a shorter text is a single shingle.
    Null, empty and blank texts get fingerprint zero, which is matched like any other. Fingerprints are
    connected if their Hamming distance is at most `max_distance`. `component_id` is the smallest doc_id
    (nulls last) in the connected component. Exactly one row with that id is marked `kept` per component,
    even with duplicate rows. Other columns are ignored, and empty input returns no rows.
    `options` are passed to `find_spanning_edges`.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words))

    with releasing_shuffles(docs.sparkSession):
        doc_summaries, _ = summarize_documents(
            docs, node=map_texts(lambda: fingerprint_batch, "long")
        )
        nodes = checkpoint(
            doc_summaries.groupBy("node").agg(
                *aliased_columns(first=f"min({KEEP_PRIORITY_SQL})", copies="count(1)")
            )
        )
        components = connected_components(
            find_spanning_edges(nodes, max_distance, **options)
        )
        # Most documents are singleton components, so filter them out before the joins below.
        duplicate_nodes = nodes.join(components, "node", "left").where(
            "root IS NOT NULL OR copies > 1"
        )
        duplicate_nodes = checkpoint(
            derive(duplicate_nodes, root="coalesce(root, node)")
        )
        representatives = duplicate_nodes.groupBy("root").agg(
            *aliased_columns(keeper="min(first)", group_size="count(1)")
        )
        node_lookup = join_groups(
            duplicate_nodes, representatives, ["root"], "node"
        ).selectExpr("node", "keeper", "copies AS group_size")
    return join_groups(
        doc_summaries, node_lookup, ["node"], "row_no", how="left"
    ).select(
        "doc_id",
        *aliased_columns(
            fingerprint="lower(lpad(hex(node), 16, '0'))",
            component_id="if(keeper IS NULL, doc_id, keeper.doc_id)",
            kept="coalesce(keeper.row_no = row_no, true)",
        ),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs` to one row per `group_by_simhash` component, preserving all columns."""
    return filter_kept_rows(docs, group_by_simhash(docs, shingle_words, max_distance))


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, segment_bits: int = 2, tile_points: int = 1024
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as linking all pairs within `max_distance`.

    The `node` column holds distinct fingerprints. Each cell's edges are reduced locally to a spanning
    forest, so the edge count is linear in the size of a dense near-duplicate cluster. A cell with more
    than `tile_points` points is hash-partitioned into slices, and each pair of slices is compared in
    its own tile. Shorter segments give a tighter lower bound and sparser cells.
    """
    if 64 % segment_bits or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segment_bits must divide 64, into more segments than max_distance"
        )
    masks_sql = ", ".join(
        map(_long_literal, build_grid_masks(segment_bits, max_distance))
    )
    points = derive(
        nodes.select("node"),
        point=_embedding_sql("node", segment_bits),
        grid=f"explode(array({masks_sql}))",
    )
    points = points.select(
        "node", "point", *aliased_columns(cell="xxhash64(grid, point & grid)")
    )
    oversized_cells = (
        points.groupBy("cell")
        .agg(*aliased_columns(slices=f"ceil(count(1) / {tile_points})"))
        .where("slices > 1")
    )
    tiled_points = derive(
        points.join(materialize_lookup_table(oversized_cells), "cell", "left"),
        own="pmod(xxhash64(node), coalesce(slices, 1))",
        other="explode(sequence(0, coalesce(slices, 1) - 1))",
        tile="xxhash64(cell, least(own, other), greatest(own, other))",
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_complete_tiles(batches):
            yield _link_tiles(*block, max_distance)

    partitioned_points = repartition_for_compute(
        tiled_points.select("tile", "point", "node"), "tile"
    ).sortWithinPartitions("tile")
    return partitioned_points.mapInArrow(find_partition_edges, "a long, b long")


def build_grid_masks(segment_bits: int, radius: int) -> list[int]:
    """Build a bitmask of each grid's segments. Every set of `radius` segments is excluded by at least one grid.

    Segments and grids are indexed by non-zero vectors of `radius + 1` bits, and a grid includes a
    segment if their dot product is odd. For any `radius` vectors, some non-zero vector is orthogonal
    to all of them (Pagh, "Locality-sensitive Hashing without False Negatives", 2016).
    """
    vectors = range(1, 2 << radius)
    segment_mask = (1 << segment_bits) - 1
    segments = [
        (vectors[shift // segment_bits % len(vectors)], segment_mask << shift)
        for shift in range(0, 64, segment_bits)
    ]
    return sorted(
        {
            sum(mask for vector, mask in segments if (vector & grid).bit_count() % 2)
            for grid in vectors
        }
    )


def _long_literal(bits: int) -> str:
    return f"{bits - (bits >> 63 << 64)}L"


def _embedding_sql(fingerprint_col: str, segment_bits: int) -> str:
    """Return a SQL expression that replaces each segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two embeddings is the popcount of their XOR.
    """
    segment_mask = (1 << segment_bits) - 1
    return " | ".join(
        f"shiftleft(shiftleft(1L, bit_count({fingerprint_col} & {_long_literal(segment_mask << shift)})) - 1, {shift})"
        for shift in range(0, 64, segment_bits)
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch tile-sorted input into blocks of uint64 columns, without splitting a tile across blocks."""
    buffer = np.empty((3, 0), dtype=np.uint64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        if buffer.shape[1] >= _POINTS_PER_BATCH and (
            last_tile_start := np.argmax(buffer[0] == buffer[0, -1])
        ):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _link_tiles(
    tiles: np.ndarray, points: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning edges for the matches in each tile, comparing rows at increasing offsets in all tiles at once."""
    unique_nodes, node_indices = np.unique(nodes.view(np.int64), return_inverse=True)
    parents = np.arange(len(unique_nodes))
    rows = np.arange(len(tiles))
    tiles = np.append(tiles, ~tiles[-1])
    for offset in count(1):
        rows = rows[tiles[rows] == tiles[rows + offset]]
        if not len(rows):
            break
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(nodes[candidates] ^ nodes[candidates + offset])
            <= max_distance
        ]
        _union(parents, node_indices[matches], node_indices[matches + offset])
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.record_batch(
        {
            "a": unique_nodes[non_roots],
            "b": unique_nodes[_find_roots(parents, non_roots)],
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the root of each node in a union-find forest, using path halving."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        np.minimum.at(parents, left, right)
