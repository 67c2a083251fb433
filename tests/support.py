"""Helpers for building inputs, reading outputs and comparing rows."""

import csv
import gzip
import math
import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.naive.common import Row
from tests.odd_rows import EdgeCaseRowBuilder
from varloom.operators.genome import Genome
from varloom.schemas import GENOME_SCHEMA, LINES_SCHEMA, TABLE_SCHEMAS
from varloom.storage import parse_partition_value


@dataclass
class FinishedJob:
    """A job's result table and output directory."""

    table: pa.Table
    folder: Path

    @property
    def rows(self) -> list[Row]:
        return [Row(row) for row in self.table.to_pylist()]


def write_project(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Copy each table, adding the edge-case rows and randomizing the row order."""
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLE_SCHEMAS
    }
    builder = EdgeCaseRowBuilder(
        [g["sample_name"] for g in tables["cohort_variants"]["genotypes"][0].as_py()],
        seed,
    )
    for name, table in tables.items():
        rows, first_column = list(getattr(builder, name)()), table.column_names[0]
        if first_column.endswith("_id"):
            rows = [row | {first_column: 10**12 + 3 * n} for n, row in enumerate(rows)]
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(
            combined.take(
                random.Random(seed).sample(range(len(combined)), len(combined))
            ),
            target_dir / f"{name}.parquet",
        )


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame) -> list[Row]:
    return [Row(row) for row in df.toArrow().to_pylist()]


def read_output_text(output_dir: Path) -> str:
    """Return the text of a directory's part files, concatenated in name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    content = b"".join(part_file.read_bytes() for part_file in part_files)
    return (
        gzip.decompress(content) if part_files[0].suffix == ".gz" else content
    ).decode()


def read_output_fields(output_dir: Path) -> list[list[str]]:
    """Return the tab-separated fields of each line, skipping '##' lines."""
    return [
        line.split("\t")
        for line in read_output_text(output_dir).split("\n")[:-1]
        if not line.startswith("##")
    ]


def read_report(output_dir: Path) -> list[list[str]]:
    """Parse a TSV report, in which empty strings and values with special characters are quoted."""
    return list(csv.reader(read_output_text(output_dir).splitlines(), delimiter="\t"))


def _normalize_value(value, data_type: pa.DataType):
    """Convert a value to nested tuples containing exactly the fields of its Arrow type."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return tuple(
            _normalize_value(value[field.name], field.type) for field in data_type
        )
    if pa.types.is_list(data_type):
        return tuple(_normalize_value(item, data_type.value_type) for item in value)
    return float(value) if pa.types.is_floating(data_type) else value


def _sort_key(row: tuple):
    return (
        repr([value for value in row if not isinstance(value, float)]),
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, within float tolerance. Expected dicts may have extra columns."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = [(field.name, field.type) for field in table.schema]
    actual_rows, expected_rows = (
        sorted(
            (
                tuple(
                    _normalize_value(row[name], data_type)
                    for name, data_type in columns
                )
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (table.to_pylist(), expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, left, right)
        ), f"{table.column_names}\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(expected_rows)


def create_genome(spark, **contigs: str) -> Genome:
    """Create a Genome from full contig sequences, split into tiles of a deliberately non-round width."""
    tiles = [
        (chrom, start, bases[start : start + 97])
        for chrom, bases in contigs.items()
        for start in range(0, len(bases), 97)
    ]
    return Genome(
        create_df(spark, GENOME_SCHEMA, [(n, *tile) for n, tile in enumerate(tiles)])
    )


def create_lines_df(spark, lines, file_name: str = "file") -> DataFrame:
    """Create a DataFrame of text lines, replacing each space with a tab."""
    return create_df(
        spark,
        LINES_SCHEMA,
        [(n, file_name, line.replace(" ", "\t")) for n, line in enumerate(lines)],
    )


def read_parquet_rows(output_dir: Path) -> list[Row]:
    return [
        Row(row)
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]


def list_partition_dirs(output_dir: Path) -> dict[str, Path]:
    """Return the directories of a partitioned output, keyed by partition value."""
    return {
        parse_partition_value(path.name): path for path in Path(output_dir).glob("*=*")
    }


def get_only_version(stage_dir: Path) -> Path:
    (version_dir,) = Path(stage_dir).glob("v*")
    return version_dir


def without_broadcasts(spark):
    """Return a new session that disables broadcast joins and salts keys with as few as a few hundred rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.varloom.broadcastLimitBytes", "0")
    session.conf.set("spark.varloom.rowsPerSlice", "150")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return session
