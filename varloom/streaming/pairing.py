"""Trim streaming reads and emit each pair once both mates have passed filtering."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from varloom.execution import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_lookup_table,
    union_all,
)
from varloom.functions import derive
from varloom.operators.reads import PAIR, READ_KEYS, READ_STATUS, pair_reads
from varloom.operators.trimming import (
    WindowTrimSettings,
    trim_and_flag_by_window,
    with_pair_status,
)
from varloom.schemas import READS_SCHEMA
from varloom.sources.fastq import write_fastq
from varloom.storage import VersionStore, read_parquet
from varloom.streaming.arrivals import run_stream
from varloom.streaming.upserts import publish_batch

_POOLED_PARTITIONS = ("status=waiting", "status=noted")
_EMPTY_POOL = {"parts": [], "rows": 0, "retired": 0}


class PairingStream:
    """Pair reads across batches, partitioning output by `status`: 'paired', 'unpaired', 'waiting' or a drop reason.

    Spark's state store holds only the read keys used for deduplication. A read whose mate is not in the same
    batch is added to a lookup pool for later batches, as a full row ('waiting') or as keys only ('noted').
    A pair is retired once both mates have arrived, whether or not they passed filtering. When retired rows
    exceed half of the pool, it is compacted by copying the unmatched rows to a new pool. This bounds the pool
    at twice the number of unmatched reads, and compaction always rewrites fewer rows than it removes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: WindowTrimSettings = WindowTrimSettings(),
    ):
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._batches = VersionStore(spark, f"{folder}/batches")

    def run(self, reads: DataFrame, interval: str | None = None) -> None:
        """Deduplicate, trim and pair incoming reads. See `run_stream` for how the query is run."""
        deduplicated = reads.select(*READ_KEYS, "bases", "quals").dropDuplicates(
            READ_KEYS
        )
        run_stream(deduplicated, self._folder, self._handle, interval, large_state=True)

    def pairs(self) -> DataFrame:
        """Return all pairs emitted so far, one row per pair."""
        paired_reads = self._read("paired")
        mate_exprs = (
            f"mate_{mate}.{name} AS {name}_{mate}"
            for mate in (1, 2)
            for name in ("bases", "quals")
        )
        return pair_reads(paired_reads).selectExpr(*PAIR, *mate_exprs)

    def waiting(self) -> DataFrame:
        """Return reads that passed filtering but whose mate has not arrived or was dropped."""
        return union_all(
            self._read("unpaired"), self._unmet(self._pool()).where("bases IS NOT NULL")
        )

    def finish(self) -> str:
        """Write the unpaired reads as FASTQ and return the output folder. Call when no more reads are expected."""
        store = VersionStore(self._spark, f"{self._folder}/unpaired")
        return store.publish(
            lambda path: write_fastq(self.waiting(), path), len(self._batches.numbers())
        ).path

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        publish_batch(
            self._batches, batch, batch_id, lambda path: self._write(batch, path)
        )

    def _write(self, batch: DataFrame, path: str) -> dict:
        """Write a batch's reads and their mates from the pool, and return the updated pool metadata."""
        reads = checkpoint(_count_mates(self._judge(batch)))
        pool = self._pool()
        singletons = derive(reads.where("mates = 1"), is_new="true")
        pooled_mates = self._pooled(pool).join(
            materialize_lookup_table(singletons.select(*PAIR)), PAIR
        )
        pooled_mates = derive(
            pooled_mates, is_new="false", drop_reason="if(bases IS NULL, 'noted', NULL)"
        )
        combined = with_pair_status(_count_mates(union_all(singletons, pooled_mates)))
        combined = derive(
            combined, status="if(status = 'unpaired' AND mates = 1, 'waiting', status)"
        )
        combined, metrics = checkpoint_with_metrics(
            combined, rows="count_if(is_new)", retired="count_if(mates = 2)"
        )
        noted_keys = combined.where("is_new AND status != 'waiting'").selectExpr(
            *READ_KEYS, "'noted' AS status"
        )
        rows = union_all(
            with_pair_status(reads.where("mates > 1")),
            combined.where("status != 'noted'"),
            noted_keys,
        )
        rows.select(*READ_KEYS, "bases", "quals", "status").write.partitionBy(
            "status"
        ).parquet(path)
        return self._next_pool(pool, metrics, path)

    def _next_pool(self, pool: dict, metrics: dict, path: str) -> dict:
        batch_dir = path.rpartition("/")[2]
        parts = [
            f"{batch_dir}/{part}"
            for part in self._batches.folder.names(batch_dir)
            if part in _POOLED_PARTITIONS
        ]
        pool = {
            key: pool[key] + delta for key, delta in {**metrics, "parts": parts}.items()
        }
        if 2 * pool["retired"] <= pool["rows"]:
            return pool
        self._unmet(pool).write.parquet(f"{path}/carried")
        return {
            "parts": [f"{batch_dir}/carried"],
            "rows": pool["rows"] - pool["retired"],
            "retired": 0,
        }

    def _pool(self) -> dict:
        latest = self._batches.latest()
        return latest.notes if latest else _EMPTY_POOL

    def _pooled(self, pool: dict) -> DataFrame:
        return read_parquet(
            self._spark,
            [f"{self._batches.folder.path}/{part}" for part in pool["parts"]],
            READS_SCHEMA,
        )

    def _unmet(self, pool: dict) -> DataFrame:
        return _count_mates(self._pooled(pool)).where("mates = 1").drop("mates")

    def _judge(self, reads: DataFrame) -> DataFrame:
        """Trim valid reads. Invalid reads pass through unchanged, with the validation error as `drop_reason`."""
        validated = derive(
            reads, fault=f"nullif({READ_STATUS}, 'ok')", raw="struct(bases, quals)"
        )
        trimmed = trim_and_flag_by_window(
            derive(validated, quals="if(fault IS NULL, quals, '')"), self._settings
        )
        return trimmed.selectExpr(
            *READ_KEYS,
            "if(fault IS NULL, upper(bases), raw.bases) AS bases",
            "if(fault IS NULL, quals, raw.quals) AS quals",
            "coalesce(fault, drop_reason) AS drop_reason",
        )

    def _read(self, status: str) -> DataFrame:
        batches = map(self._batches.get, self._batches.numbers())
        partition = f"status={status}"
        paths = [
            f"{batch.path}/{partition}"
            for batch in batches
            if partition in self._batches.folder.names(batch.name)
        ]
        return read_parquet(self._spark, paths, READS_SCHEMA)


def _count_mates(reads: DataFrame) -> DataFrame:
    return reads.withColumn("mates", count("*").over(Window.partitionBy(*PAIR)))
