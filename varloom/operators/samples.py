"""Helpers for reports that need a row for every sample, including samples with no data."""

from pyspark.sql import DataFrame

from varloom.execution import (
    broadcast_if_small,
    checkpoint_with_metrics,
    repartition_for_compute,
    total_bytes,
)
from varloom.functions import derive

_SHARD_BYTES = 4096


def distinct_samples(df: DataFrame) -> DataFrame:
    """Return the distinct `sample_name` values."""
    return df.select("sample_name").distinct()


def cross_join_samples(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Cross join `df` with `samples`. Intended for outputs that need the full Cartesian product.

    Rows are first replicated once per shard of about 200 samples and distributed over all partitions.
    A sample table too large to broadcast yields thousands of shards, so that join is well distributed too.
    """
    samples, metrics = checkpoint_with_metrics(samples, size=total_bytes(samples))
    num_shards = metrics["size"] // _SHARD_BYTES + 1
    replicated = repartition_for_compute(
        derive(df, shard=f"explode(sequence(0, {num_shards - 1}))"),
        "shard",
        *df.columns,
    )
    sharded_samples = derive(samples, shard=f"pmod(hash(sample_name), {num_shards})")
    # A single shard is always small enough to broadcast, regardless of the threshold.
    sharded_samples = (
        sharded_samples.hint("broadcast")
        if num_shards == 1
        else broadcast_if_small(sharded_samples, metrics["size"])
    )
    return replicated.join(sharded_samples, "shard").drop("shard")
