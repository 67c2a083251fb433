"""Read and write TSV reports with a single header line and NA for null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit, to_csv
from pyspark.sql.types import ArrayType, StructType

from varloom.sources.lines import build_header_lines, scan_text, write_lines

_CSV_OPTIONS = {
    "sep": "\t",
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    columns: Sequence[str] | None = None,
    header: bool = True,
    files: DataFrame | None = None,
) -> None:
    """Write `columns` (all by default) as TSV, sorted by `sort_keys`. Arrays are joined with commas.

    If given, `files` is a DataFrame of distinct partition column values, and one report is written per partition.
    """
    columns = columns or df.columns
    partition_by = files.columns if files is not None else []
    array_columns = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }
    field_exprs = (
        (
            f"concat_ws(',', cast(`{name}` AS array<string>))"
            if name in array_columns
            else f"`{name}`"
        )
        for name in columns
    )
    line_text = to_csv(expr(f"struct({', '.join(field_exprs)})"), _CSV_OPTIONS)
    lines = df.select(
        *dict.fromkeys([*partition_by, *sort_keys]), line_text.alias("line_text")
    )
    if not header:
        header_lines = None
    elif files is None:
        header_lines = build_header_lines(df.sparkSession, ["\t".join(columns)])
    else:
        header_lines = files.withColumns(
            {"header_no": lit(0), "line_text": lit("\t".join(columns))}
        )
    write_lines(lines, path, sort_keys, header_lines, partition_by)


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a TSV report, or a directory of reports with the same schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    data_lines = scan_text(spark, path).where(
        col("line_text") != "\t".join(schema.names)
    )
    return data_lines.select(
        from_csv("line_text", schema.toDDL(), _CSV_OPTIONS).alias("row")
    ).select("row.*")
