"""Read text files into DataFrames of numbered lines, and write DataFrames as sorted text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit, posexplode, split

from varloom.execution import checkpoint, materialize_lookup_table, union_all
from varloom.functions import derive, aliased_columns
from varloom.operators.ordering import sort_globally

Paths = str | Sequence[str]


def scan_text(spark: SparkSession, paths: Paths, name_glob: str = "*") -> DataFrame:
    """Recursively read lines from plain or gzipped files under `paths`.

    `piece` is the URI of the physical file. `file_name` is the logical file, which for a Spark part
    file is its parent directory. `split_start` is the byte offset of the line's input split.
    """
    parent_dir_expr = "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name) - 1)"
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=name_glob)
    return reader.text([paths] if isinstance(paths, str) else list(paths)).select(
        *aliased_columns(
            file_name=f"if(_metadata.file_name RLIKE '^part-[0-9]+-', {parent_dir_expr}, _metadata.file_path)",
            piece="_metadata.file_path",
            split_start="_metadata.file_block_start",
            line_text="value",
        )
    )


def number_lines(text: DataFrame) -> DataFrame:
    """Add a sequential `line_id` across all files and a `line_no` within each physical file.

    Lines are numbered within each input split, so only the per-split counts need sorting.
    """
    scanned = checkpoint(derive(text, place="monotonically_increasing_id()"))
    split_stats = scanned.groupBy("piece", "split_start").agg(
        *aliased_columns(lines="count(*)", first_place="min(place)")
    )

    def compute_offset(window) -> Column:
        return F.sum("lines").over(window) - expr("lines + first_place - 1")

    offsets = split_stats.select(
        "piece",
        "split_start",
        compute_offset(Window.orderBy("piece", "split_start")).alias("id_offset"),
        compute_offset(Window.partitionBy("piece").orderBy("split_start")).alias(
            "no_offset"
        ),
    )
    return scanned.join(
        materialize_lookup_table(offsets), ["piece", "split_start"]
    ).selectExpr(
        "place + id_offset AS line_id",
        "file_name",
        "line_text",
        "piece",
        "place + no_offset AS line_no",
    )


def read_lines(spark: SparkSession, paths: Paths, name_glob: str = "*") -> DataFrame:
    """Read files as `line_id`, `file_name` and `line_text`, the input schema of the `parse_*` functions."""
    return number_lines(scan_text(spark, paths, name_glob)).select(
        "line_id", "file_name", "line_text"
    )


def build_header_lines(spark: SparkSession, header_lines: Sequence[str]) -> DataFrame:
    """Build the leading header rows from literal lines, with `header_no` ascending to -1."""
    lines = spark.range(0, 1, 1, 1).select(
        posexplode(split(lit("\n".join(header_lines)), "\n"))
    )
    return lines.selectExpr(
        f"pos - {len(header_lines)} AS header_no", "col AS line_text"
    )


def write_lines(
    lines: DataFrame,
    path: str,
    sort_keys: Sequence[Column | str],
    header: DataFrame | None = None,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
    whole_files: bool = False,
    text: str = "line_text",
) -> None:
    """Write `line_text` sorted by `sort_keys`, as one directory of part files per `partition_by` value.

    Header rows come first, ordered by `header_no` and then by any sort columns they have.
    Part files cover ranges of similar size, so a large sample or contig is still written in parallel.
    `whole_files` writes a single part file per directory instead, for tools that cannot read a directory.
    `text` is the SQL expression for each row's output. It is evaluated after the sort and may yield multiple lines.
    """
    if header is not None:
        lines = union_all(header, lines)
        sort_keys = [asc_nulls_last("header_no"), *sort_keys]
    if whole_files:
        sorted_lines = lines.repartition(*partition_by).sortWithinPartitions(
            *partition_by, *sort_keys
        )
    else:
        sorted_lines = sort_globally(lines, *partition_by, *sort_keys)
    output = sorted_lines.select(*partition_by, *aliased_columns(line_text=text))
    output.write.partitionBy(*partition_by).text(
        path, compression="gzip" if gzip else None
    )


def quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected records for later inspection. Parquet preserves malformed text exactly."""
    rejected.write.parquet(path)
