"""Directory utilities for the cluster's shared file system, and atomically committed outputs.

Outputs are never deleted or overwritten. Each attempt writes to a new directory, which becomes visible
only when a small commit marker is renamed into place. Only `scratch_folder` directories are cleaned up.
"""

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by `spark.checkpoint.dir`.

    Only local sessions may leave it unset. They fall back to a temporary directory that is removed on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="varloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, chosen: str | None, label: str) -> str:
    """Return `chosen` if set, otherwise a unique path under the shared directory."""
    return chosen or f"{shared_folder(spark)}/varloom/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a randomly named temporary directory under the shared directory, and delete it on exit."""
    path = f"{shared_folder(spark)}/varloom/scratch-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"{path} could not be made anew")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class Folder:
    """A directory on any Hadoop file system, with helpers for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Spark uses to report file paths."""
        return self._files.makeQualified(self._locate()).toString()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of this directory or a subdirectory, or [] if it does not exist."""
        target = self._locate(name)
        if not self._files.exists(target):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(target)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of this directory or one of its entries, or 0 if it does not exist."""
        target = self._locate(name)
        return (
            self._files.getContentSummary(target).getLength()
            if self._files.exists(target)
            else 0
        )

    def fingerprint(self) -> dict:
        """Return the URI, size and modification time, used to detect when an input has been replaced."""
        modified_at = self._files.getFileStatus(self._locate()).getModificationTime()
        return {"path": self.uri, "bytes": self.size(), "modified": modified_at}

    def read_json(self, name: str):
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content) -> None:
        """Create a JSON file atomically, so that readers never see a partial write."""
        target = self._locate(name)
        temp_path = self._path_class(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1, sort_keys=True).encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} has already been written")


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read Parquet from `paths`, returning an empty DataFrame if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: str, column: str
) -> DataFrame:
    """Read Parquet partitioned by a non-null string column, restoring the empty strings Spark stores as null."""
    return spark.read.schema(schema).parquet(path).fillna("", [column])


def parse_partition_value(dir_name: str) -> str:
    """Decode the partition value from a `column=value` directory name."""
    value = dir_name.partition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


@dataclass(frozen=True)
class Version:
    """A committed output: its version number, directory name, path and writer-supplied metadata."""

    number: int
    name: str
    path: str
    notes: dict


class VersionStore:
    """A directory of versioned, committed outputs. Assumes a single writer at a time."""

    _MARKERS = "_complete"

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        marker_names = self.folder.names(self._MARKERS)
        return sorted(
            int(name.removesuffix(".json"))
            for name in marker_names
            if name.endswith(".json")
        )

    def is_complete(self, number: int) -> bool:
        return self.folder.has(f"{self._MARKERS}/{number}.json")

    def get(self, number: int) -> Version:
        marker = self.folder.read_json(f"{self._MARKERS}/{number}.json")
        return Version(
            number,
            marker["folder"],
            f"{self.folder.path}/{marker['folder']}",
            marker["notes"],
        )

    def latest(self) -> Version | None:
        version_numbers = self.numbers()
        return self.get(version_numbers[-1]) if version_numbers else None

    def publish(
        self, write_fn: Callable[[str], dict | None], number: int | None = None
    ) -> Version:
        """Call `write_fn` with a new directory path, then commit the version with the metadata it returns.

        The write is skipped if version `number` is already committed, so retries are idempotent.
        """
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        if not self.is_complete(number):
            dir_name = f"v{number}-{uuid.uuid4().hex[:8]}"
            metadata = write_fn(f"{self.folder.path}/{dir_name}") or {}
            self.folder.write_json(
                f"{self._MARKERS}/{number}.json",
                {"folder": dir_name, "notes": metadata},
            )
        return self.get(number)
