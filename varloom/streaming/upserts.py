"""Exactly-once writes of micro-batches to plain Parquet."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from varloom.execution import union_all
from varloom.storage import VersionStore, read_parquet

_BATCH_COLUMN = "batch_no"


def publish_batch(
    store: VersionStore,
    batch: DataFrame,
    batch_id: int,
    write_fn: Callable[[str], dict | None],
) -> None:
    """Write a batch's output idempotently, skipping the write if an earlier attempt completed it.

    A replayed batch is still fully consumed, because Spark only commits its state after all rows are read.
    """
    if store.is_complete(batch_id):
        batch.write.format("noop").mode("append").save()
    else:
        store.publish(write_fn, batch_id)


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `precedence` (by default, batch ID) per key.

    Each batch writes its rows as a new part. Every `compaction_factor` parts at one level are compacted
    into one part at the next level, which limits both the number of parts and write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (_BATCH_COLUMN,),
        compaction_factor: int = 8,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._keys = list(keys)
        self._precedence = list(precedence)
        self._fold = compaction_factor

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        def write_part(path: str) -> dict:
            df = batch.withColumn(_BATCH_COLUMN, lit(batch_id).cast("bigint"))
            parts, level = self._parts(), 0
            while list(parts.values()).count(level) >= max(self._fold - 1, 1):
                level += 1
            if to_compact := [name for name in parts if parts[name] < level]:
                df = self._merged(union_all(df, self._scan(to_compact, df.schema)))
            df.write.parquet(path)
            return {
                "level": level,
                "other_parts": {
                    name: parts[name] for name in parts if name not in to_compact
                },
            }

        publish_batch(self._versions, batch, batch_id, write_part)

    def read(self, schema: StructType) -> DataFrame:
        """Return the current snapshot of the table, which is empty before the first batch."""
        unmerged_df = self._scan(
            self._parts(), StructType(list(schema)).add(_BATCH_COLUMN, "long")
        )
        return self._merged(unmerged_df).select(*schema.names)

    def _parts(self) -> dict[str, int]:
        """Return the compaction level of each active part, keyed by folder name."""
        latest = self._versions.latest()
        return (
            latest.notes["other_parts"] | {latest.name: latest.notes["level"]}
            if latest
            else {}
        )

    def _scan(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return read_parquet(
            self._spark,
            [f"{self._versions.folder.path}/{name}" for name in parts],
            schema,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name not in self._keys))
        return (
            df.groupBy(*self._keys)
            .agg(max_by(value_struct, struct(*self._precedence)).alias("row"))
            .select(*self._keys, "row.*")
        )
