"""Pairwise sample similarity based on shared alleles (identity by state, IBS).

Sites are never exploded into sample pairs. Instead, the dosages of each tile of samples are
bit-packed and shuffled to every other tile, where matrix products count all their pairs at once.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from varloom.execution import (
    checkpoint,
    repartition_for_compute,
    materialize_lookup_table,
    union_all,
)
from varloom.functions import derive, aliased_columns
from varloom.operators.normalization import VARIANT_KEYS

_SITE_BATCH_SIZE = 4096
_MISSING_DOSAGE = -1
_TILE_PAIR_KEYS = ["top", "left", "height", "width"]
_PACKED_SCHEMA = "top long, left long, height long, width long, share long, top_bits binary, left_bits binary"


def compute_pairwise_distances(
    snps: DataFrame, cohort: DataFrame, tile: int = 1024
) -> DataFrame:
    """Compute IBS counts and distance for each sample pair in `cohort` from its split `snps`.

    Duplicate SNPs are dropped, keeping the first. A sample's dosage is its alternate allele count.
    `site_count` counts the SNPs where both samples are fully called, and `ibs0`, `ibs1` and `ibs2`
    count those where the dosages differ by 2, 1 and 0. `distance` is the fraction of allele copies
    that differ, or null if `site_count` is 0.
    """
    dosage_expr = f"if(g.gt IS NULL OR contains(g.gt, '.'), {_MISSING_DOSAGE}, length(g.gt) - length(replace(g.gt, '1')))"
    dosages_expr = f"sort_array(transform(genotypes, g -> struct(g.sample_name, tinyint({dosage_expr}) AS dose))).dose"
    sites = (
        snps.groupBy(*VARIANT_KEYS)
        .agg(
            *aliased_columns(
                doses=f"min_by({dosages_expr}, struct(record_id, alt_index))"
            )
        )
        .select("doses")
    )
    # Every record lists every sample. An all-missing placeholder site gives each pair a row even if there are no SNPs.
    sample_names = checkpoint(
        cohort.agg(
            *aliased_columns(names="max(sort_array(genotypes.sample_name))")
        ).where("names IS NOT NULL")
    )
    sites = union_all(
        sites,
        sample_names.selectExpr(
            f"array_repeat(tinyint({_MISSING_DOSAGE}), size(names)) AS doses"
        ),
    )
    num_tasks = snps.sparkSession.sparkContext.defaultParallelism
    packed = sites.mapInArrow(
        lambda batches: _pack_tiles(batches, tile, num_tasks), _PACKED_SCHEMA
    )
    pairs = (
        repartition_for_compute(packed, *_TILE_PAIR_KEYS, "share")
        .sortWithinPartitions(*_TILE_PAIR_KEYS)
        .mapInArrow(
            _count_pairs, "a long, b long, site_count long, ibs0 long, ibs2 long"
        )
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                site_count="sum(site_count)", ibs0="sum(ibs0)", ibs2="sum(ibs2)"
            )
        )
    )
    for side in "ab":
        pairs = pairs.join(
            materialize_lookup_table(
                sample_names.selectExpr(f"posexplode(names) AS ({side}, sample_{side})")
            ),
            side,
        )
    pairs = derive(
        pairs,
        ibs1="site_count - ibs0 - ibs2",
        distance="try_divide(2 * ibs0 + ibs1, 2 * site_count)",
    )
    return pairs.select(
        "sample_a", "sample_b", "site_count", "ibs0", "ibs1", "ibs2", "distance"
    )


def _pack_tiles(
    batches: Iterator[pa.RecordBatch], tile: int, num_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per site batch and tile pair, packing each tile as one bit per dosage, site and sample.

    The `share` column is a salt that splits a tile pair's sites across tasks. It takes multiple
    values only when there are fewer tile pairs than tasks.
    """
    columns = (batch["doses"] for batch in batches)
    chunks = (
        column[start : start + _SITE_BATCH_SIZE]
        for column in columns
        for start in range(0, len(column), _SITE_BATCH_SIZE)
    )
    for chunk_index, sites in enumerate(chunks, TaskContext.get().partitionId()):
        dosages = sites.flatten().to_numpy().reshape(len(sites), -1)
        tile_starts = range(0, dosages.shape[1], tile)
        bits = {
            start: np.packbits(
                [dosages[:, start : start + tile] == dosage for dosage in range(3)],
                axis=1,
            )
            for start in tile_starts
        }
        salt = chunk_index % (num_tasks // max(len(tile_starts) ** 2, 1) + 1)
        for top, left in combinations_with_replacement(tile_starts, 2):
            row = (
                top,
                left,
                bits[top].shape[2],
                bits[left].shape[2],
                salt,
                bits[top].tobytes(),
                bits[left].tobytes(),
            )
            yield pa.record_batch(
                [[value] for value in row],
                [*_TILE_PAIR_KEYS, "share", "top_bits", "left_bits"],
            )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unpack_tile(bits: bytes, num_samples: int) -> np.ndarray:
        return np.float32(
            np.unpackbits(
                np.frombuffer(bits, dtype=np.uint8).reshape(3, -1, num_samples), axis=1
            )
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    for (top, left, height, width), tile_pair_rows in groupby(
        rows, itemgetter(*_TILE_PAIR_KEYS)
    ):
        counts = 0
        for row in tile_pair_rows:
            x = unpack_tile(row["top_bits"], height)
            y = unpack_tile(row["left_bits"], width)
            ibs2 = (x.transpose(0, 2, 1) @ y).sum(axis=0)
            counts += np.int64(
                [x.sum(axis=0).T @ y.sum(axis=0), x[0].T @ y[2] + x[2].T @ y[0], ibs2]
            )
        a, b = np.triu_indices(height, top - left + 1, width)
        yield pa.record_batch(
            [top + a, left + b, *counts[:, a, b]],
            ["a", "b", "site_count", "ibs0", "ibs2"],
        )
