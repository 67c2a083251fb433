"""Read VCF and gVCF files. Sample names are resolved per file, and FORMAT per record."""

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import broadcast_if_small, checkpoint_with_metrics, total_bytes
from varloom.functions import derive, aliased_columns
from varloom.functions.genotypes import sample_field_value, parse_field
from varloom.functions.info import info_number, info_text
from varloom.functions.text import (
    parse_float,
    is_blank,
    tab_field,
    tab_field_count,
    tab_fields,
    parse_int,
)
from varloom.schemas import GENOTYPE_FIELDS
from varloom.sources.lines import Paths, read_lines

_IS_RECORD = (
    f"coalesce({tab_field_count('line_text')} = field_count AND pos IS NOT NULL, false)"
)


class VcfText:
    """Parser for lines from any number of VCF files. Each line is joined to its file's #CHROM header."""

    def __init__(self, lines: DataFrame):
        self._columns = lines.columns
        headers = (
            lines.where("startswith(line_text, '#CHROM')")
            .groupBy("file_name")
            .agg(*aliased_columns(fields=tab_fields("min_by(line_text, line_id)")))
            .selectExpr(
                "file_name",
                "size(fields) AS field_count",
                "slice(fields, 10, size(fields)) AS sample_names",
            )
        )
        self.headers, metrics = checkpoint_with_metrics(
            headers, size=total_bytes(headers)
        )
        self._content = (
            lines.where(
                f"NOT startswith(line_text, '#') AND NOT {is_blank('line_text')}"
            )
            .join(
                broadcast_if_small(self.headers, metrics["size"]), "file_name", "left"
            )
            .transform(
                derive,
                fields=tab_fields("line_text"),
                pos=parse_int(tab_field("line_text", 2)),
            )
        )

    def malformed(self) -> DataFrame:
        """Return lines whose field count does not match the header or whose POS is not an integer."""
        return self._content.where(f"NOT {_IS_RECORD}").select(*self._columns)

    def records(self) -> DataFrame:
        """Return typed site columns, `format_keys` and the raw sample fields (`cells`) split on ':'."""
        return self._content.where(_IS_RECORD).select(
            "line_id",
            "file_name",
            "sample_names",
            "fields",
            *aliased_columns(
                chrom="fields[0]",
                pos="pos",
                variant_id="nullif(get(fields, 2), '.')",
                ref_allele="get(fields, 3)",
                alt_text="get(fields, 4)",
                alt_alleles="if(get(fields, 4) = '.', array(), split(get(fields, 4), ','))",
                qual=parse_float("get(fields, 5)"),
                filters="nullif(get(fields, 6), '.')",
                info="nullif(get(fields, 7), '.')",
                format_keys="split(get(fields, 8), ':')",
                cells="transform(slice(fields, 10, size(fields)), cell -> split(cell, ':'))",
            ),
        )

    def variants(self) -> DataFrame:
        """Return the records in the variant table schema, plus `file_name`."""
        genotype_fields = ", ".join(
            f"{parse_field(name, sample_field_value(name))} AS {name}"
            for name in GENOTYPE_FIELDS
        )
        genotypes_expr = f"zip_with(sample_names, cells, (name, cell) -> struct(name AS sample_name, {genotype_fields}))"
        site_columns = [
            "chrom",
            "pos",
            "variant_id",
            "ref_allele",
            "alt_alleles",
            "qual",
            "filters",
            "info",
        ]
        return self.records().selectExpr(
            "line_id AS record_id",
            *site_columns,
            f"{genotypes_expr} AS genotypes",
            "file_name",
        )

    def gvcf_records(self, sample_name_expr: str = "get(sample_names, 0)") -> DataFrame:
        """Return single-sample gVCF records as per-sample calls. `sample_name_expr` is SQL for the sample name."""
        sample_records = derive(self.records(), cell="get(cells, 0)")
        return sample_records.select(
            *aliased_columns(record_id="line_id", sample_name=sample_name_expr),
            "chrom",
            "pos",
            *aliased_columns(
                end_pos=f"coalesce({parse_int(info_text('END'))}, pos + length(ref_allele) - 1)"
            ),
            "ref_allele",
            "alt_alleles",
            *aliased_columns(
                **{
                    name: parse_field(name, sample_field_value(name))
                    for name in GENOTYPE_FIELDS
                }
            ),
            *aliased_columns(
                min_dp=parse_int(sample_field_value("MIN_DP"), "int"),
                called_at="cast(NULL AS timestamp)",
            ),
        )


def read_vcf(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read cohort or sites-only VCF files into the variant table."""
    return VcfText(read_lines(spark, paths)).variants()


def read_gvcfs(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read per-sample gVCF files into the per-sample calls table, ignoring sidecar index files."""
    return VcfText(read_lines(spark, paths, "*.{vcf,txt,gz}")).gvcf_records()


def calls_by_sample(variants: DataFrame) -> DataFrame:
    """Flatten variants to one row per record and sample, with arrays of FILTER labels and INFO keys, plus QD."""
    sites = derive(
        variants,
        filters="split(filters, ';')",
        info_keys="coalesce(transform(split(info, ';'), entry -> substring_index(entry, '=', 1)), array())",
        qd=info_number("QD"),
    )
    return sites.selectExpr("*", "inline(genotypes)").drop("genotypes")
