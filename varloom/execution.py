"""Execution helpers for reliable checkpoints, size-checked broadcasts and concurrent writes."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from varloom.functions import derive, aliased_columns
from varloom.storage import shared_folder

# Session config keys and defaults: maximum broadcast size in bytes, and maximum rows of one group per task.
BROADCAST_LIMIT = ("spark.varloom.broadcastLimitBytes", str(48 * 1024 * 1024))
ROWS_PER_SLICE = ("spark.varloom.rowsPerSlice", "1000000")

_SAMPLE_ROWS_PER_SLICE = 200
_MIN_ROWS_PER_TASK = 500
_MIN_OUTPUT_ROWS = 10_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def save(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Use this for a sequence of steps that each write a checkpoint or a table. Peak shuffle disk
    usage is then bounded by the largest step.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and compute SQL aggregates over it in the same pass.

    Retried tasks may be counted twice, so use sums only as upper bounds or to check for zero.
    """
    observation = Observation()
    return (
        checkpoint(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def save_with_metrics(
    df: DataFrame, path: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like `checkpoint_with_metrics`, but write to a new Parquet table."""
    observation = Observation()
    return (
        save(df.observe(observation, *aliased_columns(**aggregates)), path),
        observation.get,
    )


def total_bytes(df: DataFrame) -> str:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    size_exprs = [f"{8 * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif "<" in dtype:
            size_exprs.append(f"2L * coalesce(octet_length(cast({name} AS string)), 0)")
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join hint based on the size of `df`, as measured by `total_bytes`.

    Broadcast it if it fits within the limit. Otherwise use a sort-merge join and let adaptive
    query execution handle skewed keys.
    """
    return (
        broadcast(df)
        if can_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(spark.conf.get(*BROADCAST_LIMIT))


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join so its measured size determines the join strategy."""
    lookup_df, metrics = checkpoint_with_metrics(df, size=total_bytes(df))
    return broadcast_if_small(lookup_df, metrics["size"])


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: list[str],
    row_key: str,
    size_bytes: int | None = None,
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Join `df` to `groups_df`, which has a few rows per key, using its `group_size` column to handle skew.

    If `groups_df` is too large to broadcast, each large group is salted by `row_key` into as many slices
    as needed. Pass `size_bytes` if `groups_df` is already checkpointed and measured with `total_bytes`.
    With `how="left"`, unmatched rows are preserved; their keys must not be skewed.
    If `count`, the row count of `df`, is given, a shuffle join uses one task per slice of rows.
    """
    if size_bytes is None:
        groups_df, metrics = checkpoint_with_metrics(
            groups_df, size=total_bytes(groups_df)
        )
        size_bytes = metrics["size"]
    if can_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(groups_df), keys, how)
    rows_per_slice = int(df.sparkSession.conf.get(*ROWS_PER_SLICE))
    sliced_df = derive(groups_df, slices=f"ceil(group_size / {rows_per_slice})")
    hot_keys_df = materialize_lookup_table(
        sliced_df.where("slices > 1").select(*keys, "slices").distinct()
    )
    return _salted_join(
        df.join(hot_keys_df, keys, "left"), sliced_df, keys, row_key, how, count
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_key: str,
    count: int,
    size_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` of about `count` rows to `lookup_df` when per-key counts are unknown.

    Broadcast `lookup_df` if `size_bytes` is given and within the limit. Otherwise, sample `df` by
    `row_key` to find the keys that need salting. Sampling affects only partitioning, not the result.
    """
    spark = df.sparkSession
    if size_bytes is not None and can_broadcast(spark, size_bytes):
        return df.join(broadcast(lookup_df), keys)
    rows_per_slice = int(spark.conf.get(*ROWS_PER_SLICE))
    if count <= rows_per_slice:
        return df.join(lookup_df.hint("merge"), keys)
    sample_interval = rows_per_slice // _SAMPLE_ROWS_PER_SLICE + 1
    slices = aliased_columns(
        slices=f"ceil(count(*) * {sample_interval} / {rows_per_slice})"
    )
    sampled_df = df.where(f"pmod(hash({row_key}), {sample_interval}) = 0")
    hot_keys_df = materialize_lookup_table(
        sampled_df.groupBy(*keys).agg(*slices).where("slices > 1")
    )
    return _salted_join(
        df.join(hot_keys_df, keys, "left"),
        lookup_df.join(hot_keys_df, keys, "left"),
        keys,
        row_key,
        "inner",
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    row_key: str,
    how: str,
    count: int | None = None,
) -> DataFrame:
    """Join on `keys` plus a salt. Both sides need a `slices` column with the salt count per key (null means 1)."""
    salted_df = derive(df, salt=f"pmod(xxhash64({row_key}), coalesce(slices, 1))")
    replicated_df = derive(
        lookup_df, salt="explode(sequence(0, coalesce(slices, 1) - 1))"
    )
    salted_df, replicated_df = salted_df.drop("slices"), replicated_df.drop("slices")
    if count is not None:
        salted_df, replicated_df = (
            repartition_by_output_rows(side, *keys, "salt", yielding=count)
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def repartition_for_compute(df: DataFrame, *keys, rows: int | None = None) -> DataFrame:
    """Repartition by `keys` before a compute-intensive step.

    The partition count is explicit because adaptive query execution sizes partitions by bytes and
    would coalesce those about to grow a hundredfold. Pass `rows` to use fewer partitions for small inputs.
    """
    spark = df.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    if rows is not None:
        num_partitions = min(num_partitions, rows // _MIN_ROWS_PER_TASK + 1)
    # Reverse the keys: Spark drops a repartition whose keys match the upstream aggregate's in the same order.
    return df.repartition(num_partitions, *reversed(keys))


def repartition_by_output_rows(df: DataFrame, *keys, yielding: int) -> DataFrame:
    """Repartition by `keys` before a step that outputs `yielding` rows, targeting at most one slice per task."""
    return df.repartition(get_partition_count(df.sparkSession, yielding), *keys)


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses the whole cluster with at most one slice of rows per task."""
    num_slices = -(
        -row_count // max(int(spark.conf.get(*ROWS_PER_SLICE)), _MIN_OUTPUT_ROWS)
    )
    return max(num_slices, spark.sparkContext.defaultParallelism)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to keep the cluster busy, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
