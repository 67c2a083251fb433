"""A persisted file manifest for a reads table, with a checksum per sample and file.

Files are identified by path, size and modification time. Only files missing from the manifest are scanned,
so change detection requires a listing and a scan of the new files rather than a full table scan.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varloom.execution import checkpoint, union_all
from varloom.functions import aliased_columns
from varloom.schemas import RAW_READS_SCHEMA
from varloom.storage import Folder, VersionStore, read_parquet

_FILE_COLUMNS = ["path", "uri", "bytes", "modified"]
_MANIFEST_SCHEMA = """path string, uri string, bytes bigint, modified timestamp,
    sample_name string, reads bigint, checksum decimal(38, 0)"""


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class ReadManifest:
    """Manifest of the Parquet `table`, stored in `folder` and refreshed on construction.

    `scanned` lists the files read during the refresh.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self._spark = spark
        self._table = table
        version_store = VersionStore(spark, folder)
        latest = version_store.latest()
        existing = read_parquet(
            spark, [latest.path] if latest else [], _MANIFEST_SCHEMA
        )
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(table)
        )
        files = checkpoint(
            listing.select(
                "path", "_metadata.file_path", "length", "modificationTime"
            ).toDF(*_FILE_COLUMNS)
        )
        new_files = files.join(existing, _FILE_COLUMNS, "left_anti")
        self._entries = existing.join(files, _FILE_COLUMNS, "left_semi")
        self.scanned = sorted(row.path for row in new_files.collect())
        if self.scanned:
            entries = union_all(
                self._entries,
                new_files.join(
                    _compute_checksums(self._read(self.scanned)), "uri", "left"
                ),
            )
            self._entries = read_parquet(
                spark,
                [version_store.publish(entries.write.parquet).path],
                _MANIFEST_SCHEMA,
            )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return read_parquet(self._spark, [], RAW_READS_SCHEMA)
        # Spark needs basePath to discover partition columns when reading individual files.
        options = (
            {}
            if Folder(self._spark, self._table).uri in paths
            else {"basePath": self._table}
        )
        return (
            self._spark.read.schema(RAW_READS_SCHEMA)
            .options(**options)
            .parquet(*map(literal_path, paths))
        )

    def samples(self) -> dict[str, list]:
        """Return each sample's read count and checksum, ignoring row order and duplicates within a file."""
        totals = (
            self._entries.where("sample_name IS NOT NULL")
            .groupBy("sample_name")
            .sum("reads", "checksum")
        )
        return {
            name: [read_count, str(checksum)]
            for name, read_count, checksum in totals.collect()
        }

    def reads_of(self, sample_names: Sequence[str]) -> DataFrame:
        """Return the reads for the given samples, scanning only the files that contain them."""
        sample_filter = col("sample_name").isin(list(sample_names))
        paths = sorted(
            row.path
            for row in self._entries.where(sample_filter)
            .select("path")
            .distinct()
            .collect()
        )
        return self._read(paths).where(sample_filter)


def _compute_checksums(reads: DataFrame) -> DataFrame:
    hash_columns = aliased_columns(
        uri="_metadata.file_path", content="xxhash64(read_name, mate, bases, quals)"
    )
    aggregations = aliased_columns(
        reads="count(*)", checksum="sum(cast(content AS decimal(38, 0)))"
    )
    return (
        reads.select("sample_name", *hash_columns)
        .distinct()
        .groupBy("uri", "sample_name")
        .agg(*aggregations)
    )
