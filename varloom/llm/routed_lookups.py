"""Distributed lookups in hash arrays too large for one machine. Each hash is routed to the task with its shard.

Hashes are deduplicated within each `batch` of texts, so frequent n-grams do not become hot keys.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from varloom.execution import repartition_for_compute
from varloom.llm.gram_counts import downcast
from varloom.llm.hash_arrays import HashArrays, LocalFolder, Shard
from varloom.llm.texts import binary_slices

REQUEST_SCHEMA = "batch long, table int, shard int, hashes binary"

_RESPONSE_SCHEMA = "batch long, table int, shard int, size int, counts binary"
_SHARD_KEYS = ["table", "shard"]


def build_requests(
    batch_id: int, table: int, hashes: np.ndarray, shard_bits: int
) -> pa.Table:
    """Deduplicate the hashes and group them into one request row per shard."""
    hashes = np.sort(hashes)
    hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    shards, starts = np.unique(
        (hashes >> 64 - shard_bits).astype(np.int32), return_index=True
    )
    shard_hashes = binary_slices(hashes, np.append(starts, len(hashes))).cast(
        pa.binary()
    )
    key_columns = {
        "batch": np.full(len(shards), batch_id),
        "table": np.full_like(shards, table),
        "shard": shards,
    }
    return pa.table(key_columns | {"hashes": shard_hashes})


def resolve_requests(
    requests_df: DataFrame, path: str, shard_bits: int, columns: Mapping[int, int]
) -> DataFrame:
    """Look up each request in the tables at `path`, returning compressed `counts` for its `size` hashes.

    `columns` maps each table to its column count. If `path` is mounted, tasks memory-map their shards.
    Otherwise, the shards are shuffled to the tasks.
    """
    mounted_dir = LocalFolder.mounted(requests_df.sparkSession, path)

    def unpack_hashes(requests: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(requests["hashes"].to_pylist()), dtype=np.uint64)

    def look_up_mounted(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
        table = key[0].as_py()
        return _build_responses(
            requests,
            HashArrays(mounted_dir, table, shard_bits, columns[table]).look_up(
                unpack_hashes(requests)
            ),
        )

    def look_up_shuffled(
        key: tuple[pa.Scalar, ...], requests: pa.Table, shard: pa.Table
    ) -> pa.Table:
        hashes = unpack_hashes(requests)
        width = columns[key[0].as_py()]
        results = np.zeros((len(hashes), width), dtype=np.int64)
        if len(requests) and len(shard):
            hits, rows = Shard(
                pa.BufferReader(shard["content"][0].as_buffer()), shard_bits, width
            ).look_up(hashes)
            results[hits] = rows
        return _build_responses(requests, results)

    grouped = repartition_for_compute(requests_df, *reversed(_SHARD_KEYS)).groupBy(
        *_SHARD_KEYS
    )
    if mounted_dir:
        return grouped.applyInArrow(look_up_mounted, _RESPONSE_SCHEMA)
    schema = "path string, modificationTime timestamp, length long, content binary, table int, shard int"
    shards_df = (
        requests_df.sparkSession.read.format("binaryFile").schema(schema).load(path)
    )
    return grouped.cogroup(
        shards_df.select(*_SHARD_KEYS, "content").groupBy(*_SHARD_KEYS)
    ).applyInArrow(look_up_shuffled, _RESPONSE_SCHEMA)


def _build_responses(requests: pa.Table, results: np.ndarray) -> pa.Table:
    """Split lookup results into one response per request. Hashes are omitted because the batch can recompute them."""
    sizes = [len(hashes) // 8 for hashes in requests["hashes"].to_pylist()]
    compress = zstandard.ZstdCompressor(level=1).compress
    counts = [
        compress(downcast(results[end - size : end]).tobytes())
        for size, end in zip(sizes, np.cumsum(sizes))
    ]
    responses = requests.drop_columns("hashes").append_column(
        "size", pa.array(sizes, pa.int32())
    )
    return responses.append_column("counts", pa.array(counts, pa.binary()))


class LookupResponses:
    """Lookup results for one batch and table. Replaces `HashArrays` when queried with all the requested hashes."""

    def __init__(self, responses: pa.Table, table: int, columns: int):
        table_responses = responses.filter(pc.field("table") == table).sort_by("shard")
        buffers = map(
            zstandard.ZstdDecompressor().decompress,
            table_responses["counts"].to_pylist(),
        )
        counts = (
            np.frombuffer(buf, f"u{len(buf) // (size * columns)}")
            for buf, size in zip(buffers, table_responses["size"].to_pylist())
        )
        self._rows = np.concatenate(list(counts)).reshape(-1, columns)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        if len(unique_hashes) != len(self._rows):
            raise ValueError("These are not the hashes that were asked for")
        return self._rows.take(inverse, axis=0).astype(np.int64)
