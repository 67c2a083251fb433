"""Distributed n-gram count aggregation that shuffles compressed blocks instead of one row per n-gram.

A `Counts` is a list of unsigned columns: `width` key columns that identify an n-gram, followed by the
columns to sum. The top bits of an n-gram's hash determine its shard. Tasks pre-aggregate their counts
before the shuffle, so frequent n-grams do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from varloom.execution import repartition_for_compute
from varloom.llm.texts import iter_chunks, hash_columns

Counts = list[np.ndarray]

BLOCK_DDL = "shard long, size long, columns array<array<binary>>"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "columns": pa.list_(pa.list_(pa.binary())),
    }
)
# Limit each shuffle's fan-out to 2**BITS_PER_SHUFFLE to keep blocks large. More shards require more shuffles.
BITS_PER_SHUFFLE = 10
# Large numbers of shards are processed in up to four waves, each with at least 2**BITS_PER_WAVE shards.
BITS_PER_WAVE = 6
_MAX_WAVE_BITS = 2
_ROWS_PER_FLUSH = 1 << 20


def aggregate_counts(counts: Counts, width: int) -> tuple[np.ndarray, Counts]:
    """Sum counts by n-gram hash. Return the sorted distinct hashes and one aggregated row per hash."""
    hashes = hash_columns(*counts[:width])
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_last = np.ones(len(hashes), dtype=bool)
    is_last[:-1] = hashes[:-1] != hashes[1:]
    last_indices = np.flatnonzero(is_last)
    row_indices = order[last_indices]

    def sum_by_hash(column: np.ndarray) -> np.ndarray:
        return downcast(
            np.diff(
                np.cumsum(column[order], dtype=np.uint64)[last_indices],
                prepend=np.uint64(0),
            )
        )

    sums = [
        sum_by_hash(column) if column.any() else column[: len(row_indices)]
        for column in counts[width:]
    ]
    return (
        hashes[last_indices],
        [column[row_indices] for column in counts[:width]] + sums,
    )


def downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


class Sharding:
    """Hash partitioning of n-grams with `width` key columns into `2**bits` shards."""

    def __init__(self, width: int, bits: int):
        num_shuffles = max(-(-bits // BITS_PER_SHUFFLE), 1)
        self.width = width
        self.bits = bits
        self._step = max(-(-bits // num_shuffles), 1)

    def blocks(
        self, counts: Counts, source_id: int, partitioned_bits: int = 0
    ) -> pa.Table:
        """Aggregate the rows and pack them into one compressed block per destination of the next shuffle.

        If a block still spans multiple shards, `source_id` selects the shard that will partition it further.
        """
        hashes, counts = aggregate_counts(counts, self.width)
        prefix_bits = min(partitioned_bits + self._step, self.bits)
        prefixes = hashes >> 64 - prefix_bits
        # Sort each block by its first column, which is delta-encoded.
        order = np.argsort(
            prefixes << 32 | counts[0] >> max(8 * counts[0].itemsize - 32, 0)
        )
        prefixes, block_starts = np.unique(prefixes, return_index=True)
        suffix_bits = self.bits - prefix_bits
        # Nearly all of the compression comes from entropy coding, so skip searching for short matches.
        zstd_params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
        compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
        rows = []
        for prefix, row_indices in zip(
            prefixes.tolist(), np.split(order, block_starts[1:])
        ):
            first_column, *other_columns = (column[row_indices] for column in counts)
            columns = [
                np.diff(first_column, prepend=first_column.dtype.type(0)),
                *other_columns,
            ]
            planes = [
                [compress(plane.tobytes()) for plane in _to_byte_planes(column)]
                for column in columns
            ]
            rows.append(
                {
                    "shard": prefix << suffix_bits | source_id % (1 << suffix_bits),
                    "size": len(row_indices),
                    "columns": planes,
                }
            )
        return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

    def count(
        self, texts: DataFrame, make_counter: Callable[[], Callable[[pa.Array], Counts]]
    ) -> DataFrame:
        """Return blocks of counts for the `text` column. Each task calls `make_counter` once to get its counter."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            count_ngrams = make_counter()
            partition_id = TaskContext.get().partitionId()
            chunk_counts = (
                count_ngrams(batch["text"][rows])
                for batch in batches
                for rows in iter_chunks(batch["text"])
            )
            for counts in _pooled(chunk_counts):
                yield from self.blocks(counts, partition_id).to_batches()

        return texts.mapInArrow(count_partition, BLOCK_DDL)

    def waves(self) -> list[str]:
        """Return SQL predicates that split map-side blocks into waves, keeping each shard's counts in one wave."""
        wave_bits = min(max(self.bits - BITS_PER_WAVE, 0), _MAX_WAVE_BITS, self._step)
        return [
            f"shiftright(shard, {self.bits - wave_bits}) = {wave}"
            for wave in range(1 << wave_bits)
        ]

    def gather(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the blocks to their final shards and group them by shard."""
        for partitioned_bits in range(self._step, self.bits, self._step):
            blocks = (
                repartition_for_compute(blocks, "shard")
                .groupBy("shard")
                .applyInArrow(self._relay(partitioned_bits), BLOCK_DDL)
            )
        return repartition_for_compute(blocks, "shard").groupBy("shard")

    def _relay(self, partitioned_bits: int) -> Callable:
        return lambda key, blocks: self.blocks(
            unpack_blocks(blocks), key[0].as_py(), partitioned_bits
        )


def unpack_blocks(blocks: pa.Table) -> Counts:
    """Decompress blocks and concatenate their rows. Requires at least one block."""
    decompress = zstandard.ZstdDecompressor().decompress
    sizes = blocks["size"].to_numpy()
    spans = [slice(end - size, end) for size, end in zip(sizes, np.cumsum(sizes))]
    counts = []
    for planes_by_block in zip(*blocks["columns"].to_pylist()):
        dtype = np.min_scalar_type(
            256 ** max(map(len, planes_by_block)) - 1
        ).newbyteorder("<")
        byte_matrix = np.zeros((sizes.sum(), dtype.itemsize), dtype=np.uint8)
        for span, planes in zip(spans, planes_by_block):
            for byte_index, plane in enumerate(planes):
                byte_matrix[span, byte_index] = np.frombuffer(
                    decompress(plane), dtype=np.uint8
                )
        counts.append(byte_matrix.view(dtype).ravel())
    return [
        downcast(
            np.concatenate(
                [np.cumsum(counts[0][span], dtype=np.uint64) for span in spans]
            )
        ),
        *counts[1:],
    ]


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split a column into byte planes, least significant first, dropping all-zero high-order planes."""
    byte_matrix = (
        column.astype(column.dtype.newbyteorder("<"), copy=False)
        .view(np.uint8)
        .reshape(len(column), -1)
    )
    return byte_matrix.T[: (int(column.max()).bit_length() + 7) // 8]


def _pooled(parts: Iterable[Counts]) -> Iterator[Counts]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(counts[0]) for counts in buffer) >= _ROWS_PER_FLUSH:
            yield [np.concatenate(columns) for columns in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(columns) for columns in zip(*buffer)]
