"""BED: tab-separated intervals with three or more fields and no header."""

from pyspark.sql import DataFrame

from varloom.functions import derive, aliased_columns
from varloom.functions.text import is_blank, tab_fields, null_if_in, parse_int
from varloom.sources.lines import write_lines

_IS_INTERVAL = "coalesce(start_pos < end_pos, false)"


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.where("NOT startswith(line_text, '#')").transform(
        derive,
        fields=tab_fields("line_text"),
        start_pos=parse_int("get(fields, 1)"),
        end_pos=parse_int("get(fields, 2)"),
    )


def parse_bed(lines: DataFrame) -> DataFrame:
    """Parse each interval line into a row, with the fourth field as `label` and any remaining fields in `extra`."""
    return (
        _split_fields(lines)
        .where(_IS_INTERVAL)
        .select(
            "line_id",
            "file_name",
            *aliased_columns(chrom="fields[0]"),
            "start_pos",
            "end_pos",
            *aliased_columns(
                label=null_if_in("get(fields, 3)", "", "."),
                extra="slice(fields, 5, size(fields))",
            ),
        )
    )


def malformed_bed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid intervals, ignoring comment, track, browser and blank lines."""
    is_ignored = (
        rf"{is_blank('line_text')} OR line_text RLIKE r'\A(track|browser)(\s|\z)'"
    )
    return (
        _split_fields(lines)
        .where(f"NOT {_IS_INTERVAL} AND NOT ({is_ignored})")
        .select(*lines.columns)
    )


def write_bed(df: DataFrame, path: str) -> None:
    """Write `bed_text` in `line_no` order."""
    write_lines(df.selectExpr("line_no", "bed_text AS line_text"), path, ["line_no"])
