"""List a directory tree as a DataFrame of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from varloom.sources.flag_reports import REPORT_SUFFIX
from varloom.storage import Folder


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List non-empty files under `root` with relative paths. Content is loaded only for flag reports."""
    prefix_length = len(Folder(spark, root).uri) + 1

    def scan_files(name_glob: str) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, pathGlobFilter=name_glob)
            .load(root)
        )

    reports = scan_files(f"*{REPORT_SUFFIX}").selectExpr(
        "path", "cast(content AS string) AS file_text"
    )
    return (
        scan_files("*")
        .join(reports, "path", "left")
        .withColumn("file_path", expr(f"substr(path, {prefix_length + 1})"))
        .selectExpr(
            "file_path",
            "length AS size_bytes",
            "modificationTime AS modified_at",
            "file_text",
        )
    )
