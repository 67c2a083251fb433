"""Parse GFF3 gene models: nine tab-separated fields, the last containing percent-encoded attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varloom.functions import derive, aliased_columns, only_if
from varloom.functions.text import (
    parse_float,
    id_attribute,
    is_blank,
    format_nullable,
    percent_decode,
    tab_field,
    tab_field_count,
    tab_fields,
    parse_int,
)
from varloom.operators.ordering import with_rank

GENE_FEATURE = "protein_coding_gene"

_START = parse_int(tab_field("line_text", 4))
_END = parse_int(tab_field("line_text", 5))
_IS_FEATURE = f"coalesce({tab_field_count('line_text')} = 9 AND {_START} BETWEEN 1 AND {_END}, false)"


def _split_fields(lines: DataFrame) -> DataFrame:
    data_lines = lines.where(
        f"NOT startswith(line_text, '#') AND NOT {is_blank('line_text')}"
    )
    return derive(data_lines, fields=tab_fields("line_text"))


def _parse_feature_lines(lines: DataFrame) -> DataFrame:
    features = _split_fields(lines).where(_IS_FEATURE)
    return derive(
        features,
        chrom="fields[0]",
        feature_type="get(fields, 2)",
        start_pos=f"{_START} - 1",
        end_pos=_END,
    )


def malformed_gff_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid features, excluding comments and blank lines."""
    return _split_fields(lines).where(f"NOT {_IS_FEATURE}").select(*lines.columns)


def parse_gff(lines: DataFrame) -> DataFrame:
    """Parse typed features with a 0-based start and decoded `attributes`. Duplicate keys keep their first value."""
    entry_expr = "struct(substring_index(entry, '=', 1) AS key, substr(entry, instr(entry, '=') + 1) AS value)"
    features = derive(
        _parse_feature_lines(lines),
        origin="get(fields, 1)",
        entries=f"transform(filter(split(get(fields, 8), ';'), entry -> contains(entry, '=')), entry -> {entry_expr})",
        written="map_from_entries(filter(entries, (entry, n) -> array_position(entries.key, entry.key) = n + 1))",
        attributes=f"transform_values(written, (key, value) -> {percent_decode('value')})",
    )
    detail_columns = aliased_columns(
        score=parse_float("get(fields, 5)"),
        strand=only_if("get(fields, 6) IN ('+', '-')", "fields[6]"),
        phase=only_if("get(fields, 7) IN ('0', '1', '2')", "int(fields[7])"),
        feature_id="attributes['ID']",
        feature_name="attributes['Name']",
        description="attributes['description']",
        parents=f"coalesce(transform(split(written['Parent'], ','), id -> {percent_decode('id')}), array())",
        attribute_count="size(attributes)",
    )
    return features.select(
        "line_id",
        "chrom",
        "origin",
        "feature_type",
        "start_pos",
        "end_pos",
        *detail_columns,
        "attributes",
    )


def gff_to_bed(
    lines: DataFrame, pattern: str = GENE_FEATURE, search_line: bool = True
) -> DataFrame:
    """Convert features to ten-column BED lines (`bed_text`), with `line_no` giving their sorted position.

    Keep features whose line contains `pattern` or, if `search_line` is false, whose type equals it.
    """
    name_expr = format_nullable(id_attribute("fields[8]"), ".")
    columns = f"chrom, start_pos, end_pos, {name_expr}, fields[5], fields[6], fields[1], fields[2], fields[7], fields[8]"
    bed_text = aliased_columns(
        bed_text=only_if("size(fields) = 9", rf"concat_ws('\t', {columns})")
    )
    features = _parse_feature_lines(lines).select(
        "line_id", "chrom", "start_pos", "end_pos", "feature_type", *bed_text
    )
    is_match = (
        col("bed_text").contains(pattern)
        if search_line
        else col("feature_type") == pattern
    )
    return with_rank(
        features.where(is_match),
        "line_no",
        ["chrom", "start_pos", "end_pos", "line_id"],
    )
