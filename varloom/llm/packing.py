"""Sequence packing: combine documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of n tokens costs `linear * n + quadratic * n**2`.
Sequences of equal length can therefore differ widely in cost, and the most expensive stalls a training step.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64, zeroifnull

from varloom.execution import repartition_for_compute
from varloom.functions.vectorized import expand_counts, flatten_strings
from varloom.llm.texts import (
    CHUNK_BYTES,
    binary_slices,
    iter_chunks,
    make_struct_array,
    sanitized_text_column,
)
from varloom.llm.tokenizing import WordCachingTokenizer, get_worker_tokenizer

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece of a given length.

    By default, attention costs as much as the rest of a layer at 6,144 tokens, as in a model with hidden size 1,024.
    """

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 1024,
    end_id: int = 0,
    cost: AttentionCost = AttentionCost(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence: sequence_id, n_tokens, cost, ids (little-endian uint32, unpadded) and pieces.

    Each document is encoded as its token ids followed by `end_id`, so null or empty text yields just
    that token. Every token belongs to exactly one piece, which records its doc_id, its start in the
    document and its offset in the sequence. Long documents are first split into chunks of `capacity`.
    Chunks are hash-partitioned into shards of about `shard_bytes` of text. Each shard is packed
    independently and leaves less than one sequence of padding. The result does not depend on how
    `docs` is partitioned, and ties are broken by doc_id. Sequence ids are unique but not consecutive.

    Duplicate rows are each packed, a null doc_id stays null, other columns are ignored, and empty
    input returns no sequences.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text_column().alias("text")
    )
    num_shards = math.ceil(
        (docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1)
        / shard_bytes
    )
    # Shuffle token ids as two bytes each when the vocabulary is small enough.
    id_dtype = np.min_scalar_type(
        max(WordCachingTokenizer(tokenizer_broadcast.value).greatest_id, end_id)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_worker_tokenizer(tokenizer_broadcast)
        for batch in batches:
            for rows in iter_chunks(batch["text"], 2 * CHUNK_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][rows])
                ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                doc_indices, chunk_indices = expand_counts(-(-doc_lengths // capacity))
                chunk_lengths = np.minimum(
                    doc_lengths[doc_indices] - chunk_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": chunk_indices * capacity,
                        "length": chunk_lengths,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": binary_slices(
                            ids, np.cumulative_sum(chunk_lengths, include_initial=True)
                        ).cast(pa.binary()),
                    }
                )

    def pack(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), shard, id_dtype, capacity, cost)

    sharded_chunks = texts.mapInArrow(tokenize, _CHUNK_SCHEMA).withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), num_shards)
    )
    return (
        repartition_for_compute(sharded_chunks, "shard")
        .groupBy("shard")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_sequences` output into one row per piece: sequence_id, the five piece fields and the piece's `ids`."""
    piece_ids_sql = "substring(ids, int(4 * p.offset + 1), int(4 * p.length))"
    pieces_sql = f"explode(transform(pieces, p -> struct(p AS piece, {piece_ids_sql} AS ids))) AS part"
    return sequences.selectExpr("sequence_id", pieces_sql).select(
        "sequence_id", "part.piece.*", "part.ids"
    )


def plan_balanced_packing(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> list[tuple[int, int, int, int]]:
    """Assign items to the minimum number of sequences, returning (sequence, item, start, length) for each piece.

    An item that fits in no sequence is split: it fills the one with the most free space, and the remainder is requeued.
    """
    num_sequences = -(-sum(lengths) // capacity)
    costs, assignments = [0.0] * num_sequences, []
    item_heap = sorted((-length, item, 0) for item, length in enumerate(lengths))
    # Item lengths never increase, so a sequence stays in `space_heap` (most free space first) until items
    # fit in it, then moves to `cost_heap` (lowest cost first).
    space_heap = [(-capacity, sequence) for sequence in range(num_sequences)]
    cost_heap = []
    while item_heap:
        neg_length, item, start = heapq.heappop(item_heap)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence, -neg_free_space))
        _, sequence, free_space = heapq.heappop(cost_heap)
        piece_length = min(-neg_length, free_space)
        assignments.append((sequence, item, start, piece_length))
        costs[sequence] += cost.of(piece_length)
        if piece_length < free_space:
            heapq.heappush(space_heap, (piece_length - free_space, sequence))
        if piece_length < -neg_length:
            heapq.heappush(
                item_heap, (neg_length + piece_length, item, start + piece_length)
            )
    return assignments


def _pack_shard(
    shard_id: int,
    shard: pa.Table,
    id_dtype: np.dtype,
    capacity: int,
    cost: AttentionCost,
) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    assignments = np.array(
        plan_balanced_packing(shard["length"].to_pylist(), capacity, cost)
    )
    sequences, items, starts, lengths = assignments[
        np.argsort(assignments[:, 0], kind="stable")
    ].T
    piece_offsets = np.cumulative_sum(lengths, include_initial=True)
    first_piece_indices = np.searchsorted(sequences, np.arange(sequences[-1] + 2))
    sequence_offsets = piece_offsets[first_piece_indices]

    data, item_offsets = flatten_strings(shard["ids"].combine_chunks())
    source_ids = data.view(id_dtype)
    source_offsets = item_offsets[items] // id_dtype.itemsize + starts
    ids = np.concatenate(
        [
            source_ids[offset : offset + length]
            for offset, length in zip(source_offsets, lengths)
        ],
        dtype="<u4",
    )
    pieces = make_struct_array(
        doc_id=shard["doc_id"].take(items).combine_chunks(),
        start=shard["start"].to_numpy()[items] + starts,
        length=lengths,
        doc_tokens=shard["doc_tokens"].to_numpy()[items],
        offset=piece_offsets[:-1] - sequence_offsets[sequences],
    )
    return pa.table(
        {
            "sequence_id": (shard_id << 32) + np.arange(sequences[-1] + 1),
            "n_tokens": np.diff(sequence_offsets),
            "cost": np.bincount(sequences, cost.of(lengths)),
            "ids": binary_slices(ids, sequence_offsets).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(
                first_piece_indices.astype(np.int32), pieces
            ),
        }
    )
