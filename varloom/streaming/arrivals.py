"""Read incoming files as a stream and run streaming queries over them."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varloom.storage import VersionStore

# Late data must not be dropped, so there is no watermark to evict state. RocksDB keeps the state off-heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_arrivals(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in `landing_dir`, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def replay_table(table: DataFrame, landing_dir: str, num_batches: int = 3) -> DataFrame:
    """Backfill a table by writing it to `landing_dir` once, in stored order, and streaming it in micro-batches."""

    def write_files(path: str) -> dict:
        table.write.option(
            "maxRecordsPerFile", ceil(table.count() / num_batches)
        ).parquet(path)
        return {
            "files": len(
                table.sparkSession.read.schema(table.schema).parquet(path).inputFiles()
            )
        }

    version = VersionStore(table.sparkSession, landing_dir).publish(
        write_files, number=0
    )
    return read_arrivals(
        table.sparkSession,
        version.path,
        table.schema,
        ceil(version.notes["files"] / num_batches),
    )


def run_stream(
    stream: DataFrame,
    job_dir: str,
    handle_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> None:
    """Run the stream, passing each micro-batch's new and updated rows to `handle_batch`.

    Without a `trigger_interval` such as '1 minute', the query stops after processing all available data.
    """
    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(handle_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so these settings can be unset afterwards.
    added_keys = [
        key
        for key in LARGE_STATE_SETTINGS
        if large_state and conf.get(key, None) is None
    ]
    for key in added_keys:
        conf.set(key, LARGE_STATE_SETTINGS[key])
    try:
        query = writer.start()
    finally:
        for key in added_keys:
            conf.unset(key)
    query.awaitTermination()
