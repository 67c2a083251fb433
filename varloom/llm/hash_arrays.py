"""Lookup tables from 64-bit hashes to rows of counts, stored as memory-mapped shards of sorted arrays.

The top bits of a hash select its shard, the next bits select a bucket of four to eight entries, and the
rest are stored as the `tail`. Count rows are highly repetitive, so they are dictionary-encoded.
The operating system pages data in on demand and shares those pages across all tasks on a machine.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from varloom.llm.gram_counts import Counts, downcast
from varloom.llm.texts import factorize
from varloom.storage import Folder


def serialize_shard(
    hashes: np.ndarray, counts: Counts, shard_bits: int, tail_type: type
) -> bytes:
    """Serialize one shard's sorted distinct hashes and their counts as an Arrow IPC stream.

    64-bit tails preserve the full hash. With 32-bit tails, the probability that a lookup returns
    another hash's entry is below 2 in a billion, regardless of table size.
    """
    bucket_bits = (len(hashes) // 8).bit_length()
    buckets, tails = _split_hashes(hashes, shard_bits, bucket_bits, np.dtype(tail_type))
    codes = np.zeros(len(hashes), dtype=np.int64)
    for column in counts:
        column_codes = factorize(column)[0] if column.itemsize > 4 else column
        codes, distinct = factorize(codes << 32 | column_codes)
    distinct_indices = np.empty(len(distinct), dtype=np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    arrays = {
        "starts": downcast(
            np.cumulative_sum(
                np.bincount(buckets, minlength=1 << bucket_bits), include_initial=True
            )
        ),
        "tails": tails,
        "codes": downcast(codes),
        "rows": np.column_stack(
            [column[distinct_indices] for column in counts]
        ).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def write_shards(shards: DataFrame, folder: str) -> None:
    """Write each (table, shard, content) row to its own file, leaving existing shards in place.

    The text writer passes bytes through unchanged, and commits only the files of successful tasks.
    """
    output_df = shards.selectExpr("table", "shard", "string(content)")
    output_df.write.mode("append").partitionBy("table", "shard").text(
        folder, compression="none"
    )


@dataclass(frozen=True)
class LocalFolder:
    """Reference to an output folder that tasks can read through the local filesystem."""

    path: str
    is_fetched: bool

    @staticmethod
    def of(spark: SparkSession, folder: str) -> "LocalFolder":
        """Use a mounted folder in place, or register a remote folder for executors to download as needed."""
        if mounted := LocalFolder.mounted(spark, folder):
            return mounted
        uri = Folder(spark, folder).uri
        spark.sparkContext.addFile(uri, recursive=True)
        return LocalFolder(uri.rpartition("/")[2], True)

    @staticmethod
    def mounted(spark: SparkSession, folder: str) -> "LocalFolder | None":
        """Return the locally mounted folder, or None if it is only accessible through Hadoop."""
        uri = Folder(spark, folder).uri
        return (
            LocalFolder(uri.removeprefix("file:"), False)
            if uri.startswith("file:")
            else None
        )

    def resolve(self) -> Path:
        path = Path(SparkFiles.get(self.path) if self.is_fetched else self.path)
        if not path.is_dir():
            raise FileNotFoundError(f"This executor cannot see {path}")
        return path


class Shard:
    """Zero-copy view of the arrays produced by `serialize_shard`."""

    def __init__(self, source: pa.NativeFile, shard_bits: int, columns: int):
        arrays = pa.ipc.open_stream(source).read_next_batch().columns
        self._starts, self._tails, self._codes, rows = (
            array.values.to_numpy() for array in arrays
        )
        self._shard_bits = shard_bits
        self._rows = rows.reshape(-1, columns)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and count rows of the hashes found by a vectorized binary search of their buckets."""
        starts, tails = self._starts, self._tails
        buckets, target_tails = _split_hashes(
            hashes, self._shard_bits, (len(starts) - 2).bit_length(), tails.dtype
        )
        first = starts[buckets].astype(np.int64)
        last = starts[buckets + 1].astype(np.int64) - 1
        positions = np.minimum(first, last)
        for power in reversed(range(int((last - positions).max()).bit_length())):
            probes = np.minimum(positions + (1 << power), last)
            positions += (probes - positions) * (tails[probes] <= target_tails)
        hits = np.flatnonzero((first <= last) & (tails[positions] == target_tails))
        return hits, self._rows.take(self._codes[positions[hits]], axis=0)


class HashArrays:
    """On-disk lookup table whose shards are memory-mapped lazily."""

    def __init__(self, folder: LocalFolder, table: int, shard_bits: int, columns: int):
        self._folder = folder.resolve() / f"table={table}"
        self._shard_bits = shard_bits
        self._columns = columns
        self._mapped: dict[int, Shard | None] = {}

    def _shard(self, shard_id: int) -> Shard | None:
        if shard_id not in self._mapped:
            self._mapped[shard_id] = None
            for file in self._folder.glob(f"shard={shard_id}/part-*"):
                with pa.memory_map(str(file)) as source:
                    self._mapped[shard_id] = Shard(
                        source, self._shard_bits, self._columns
                    )
        return self._mapped[shard_id]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for hashes missing from the table."""
        order = np.argsort(hashes)
        hashes, counts = hashes[order], np.zeros(
            (len(hashes), self._columns), dtype=np.int64
        )
        shard_ids = (hashes >> 64 - self._shard_bits).view(np.int64)
        bounds = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(hashes))
        for start, end in zip(bounds, bounds[1:]):
            if shard := self._shard(shard_ids[start]):
                hits, rows = shard.look_up(hashes[start:end])
                counts[order[start + hits]] = rows
        return counts


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = hashes << shard_bits
    tails = suffixes << bucket_bits >> 64 - 8 * tail_type.itemsize
    return (suffixes >> 64 - bucket_bits).view(np.int64), tails.astype(tail_type)
