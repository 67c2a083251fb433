"""Write sorted, gzipped VCF and gVCF files."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr, lit, when

from varloom.execution import checkpoint_with_metrics, union_all
from varloom.functions import derive, aliased_columns
from varloom.functions.alleles import NON_REF
from varloom.functions.genotypes import format_field
from varloom.functions.info import parse_filter_labels
from varloom.functions.text import format_nullable
from varloom.operators.genome import Genome, contig_order
from varloom.operators.samples import cross_join_samples
from varloom.schemas import EFFECT_FIELDS, GENOTYPE_FIELDS
from varloom.sources.lines import build_header_lines, write_lines

_FILEFORMAT_LINE = "##fileformat=VCFv4.2"
_COLUMN_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
_FILTER_LINE = '##FILTER=<ID=%s,Description="Failed the filter of this name">'

# Number, type and description of the INFO and FORMAT keys that this library writes.
_INFO_DEFINITIONS = {
    "AC": ("A", "Integer", "Called copies of each alternate allele"),
    "AF": ("A", "Float", "Share of each alternate allele among the called copies"),
    "AN": ("1", "Integer", "Called copies of all alleles"),
    "DP": ("1", "Integer", "Read depth over all samples"),
    "QD": ("1", "Float", "Quality per read of the samples that carry the variant"),
    "MQ": ("1", "Float", "Root mean square of the mapping qualities"),
    "FS": ("1", "Float", "Phred-scaled p-value of the Fisher test for strand bias"),
    "SOR": ("1", "Float", "Symmetric odds ratio for strand bias"),
    "MQRankSum": (
        "1",
        "Float",
        "Rank-sum z-score of the alternate reads' mapping qualities",
    ),
    "ReadPosRankSum": (
        "1",
        "Float",
        "Rank-sum z-score of the alternate bases' distances to a read end",
    ),
    "VQSLOD": ("1", "Float", "Log odds that the variant is true"),
    "ANN": (".", "String", f"Effects: '{' | '.join(EFFECT_FIELDS.values())}'"),
    "END": ("1", "Integer", "Last position of a block"),
}
_FORMAT_DEFINITIONS = {
    "GT": ("1", "String", "Genotype"),
    "AD": ("R", "Integer", "Reads per allele"),
    "DP": ("1", "Integer", "Read depth"),
    "GQ": ("1", "Integer", "Genotype quality"),
    "MIN_DP": ("1", "Integer", "Least depth in a block"),
    "PGT": ("1", "String", "Genotype as phased by reads"),
    "PID": ("1", "String", "Name of the phase set"),
    "PL": ("G", "Integer", "Phred-scaled genotype likelihoods"),
    "PS": ("1", "Integer", "First position of the phase set"),
}


def _build_meta_lines(genome: Genome, filter_labels: Iterable[str] = ()) -> DataFrame:
    """Build the meta-information lines that precede the #CHROM header."""
    definition_lines = [
        f'##{section}=<ID={key},Number={number},Type={value_type},Description="{description}">'
        for section, definitions in (
            ("INFO", _INFO_DEFINITIONS),
            ("FORMAT", _FORMAT_DEFINITIONS),
        )
        for key, (number, value_type, description) in definitions.items()
    ]
    meta_lines = [
        _FILEFORMAT_LINE,
        *definition_lines,
        *(_FILTER_LINE % label for label in filter_labels),
    ]
    contig_expr = "concat('##contig=<ID=', chrom, ',length=', contig_length, '>')"
    contig_lines = genome.contigs.select(
        "first_tile", *aliased_columns(header_no="1", line_text=contig_expr)
    )
    return union_all(
        build_header_lines(genome.tiles.sparkSession, meta_lines), contig_lines
    )


def _concat_present_fields(
    field_exprs: Mapping[str, str], is_present: Mapping[str, str]
) -> str:
    """Build SQL that joins fields with ':', including only those whose `is_present` condition holds."""
    return "concat_ws(':', {})".format(
        ", ".join(
            f"if({is_present[name]}, {field_exprs[name]}, NULL)" for name in field_exprs
        )
    )


def _format_column(field_names: Iterable[str], is_present: Mapping[str, str]) -> str:
    return _concat_present_fields(
        {name: f"'{name.upper()}'" for name in field_names}, is_present
    )


def _with_line_text(variants: DataFrame) -> DataFrame:
    is_present = {name: f"has_{name}" for name in GENOTYPE_FIELDS}
    presence_flags = {
        f"has_{name}": f"exists(genotypes, g -> g.{name} IS NOT NULL)"
        for name in GENOTYPE_FIELDS
    }
    genotype_expr = _concat_present_fields(
        {
            name: format_nullable(format_field(name, "g"), ".")
            for name in GENOTYPE_FIELDS
        },
        is_present,
    )
    samples_expr = f"sort_array(transform(genotypes, g -> struct(g.sample_name AS name, {genotype_expr} AS text))).text"
    field_exprs = [
        "chrom",
        "pos",
        format_nullable("variant_id", "."),
        "ref_allele",
        "if(size(alt_alleles) = 0, '.', array_join(alt_alleles, ',', '.'))",
        format_nullable("try_cast(qual AS decimal(38, 2))", "."),
        format_nullable("filters", "."),
        format_nullable("info", "."),
        _format_column(GENOTYPE_FIELDS, is_present),
        samples_expr,
    ]
    flagged = derive(variants, **presence_flags | {"has_gt": "true"})
    return derive(flagged, line_text=rf"concat_ws('\t', {', '.join(field_exprs)})")


def _build_lines_and_header(
    variants: DataFrame, genome: Genome, *extra_columns
) -> tuple[DataFrame, DataFrame, list]:
    """Return the formatted lines, header and sort keys.

    Lines are checkpointed to avoid formatting them twice, since the sort first samples them for partition bounds.
    """
    position_keys = [
        name for name in ("pos", "record_id", "alt_index") if name in variants.columns
    ]
    formatted = derive(
        _with_line_text(variants), samples="sort_array(genotypes.sample_name)"
    )
    lines = genome.with_contig(
        formatted.select(
            "chrom", *position_keys, "line_text", "filters", "samples", *extra_columns
        )
    )
    lines, metrics = checkpoint_with_metrics(lines, samples="max(samples)")
    filter_labels = sorted(
        label
        for (label,) in lines.selectExpr(f"explode({parse_filter_labels()})")
        .distinct()
        .collect()
    )
    column_header = build_header_lines(
        variants.sparkSession,
        ["\t".join([_COLUMN_HEADER, *(metrics["samples"] or [])])],
    )
    header = union_all(
        _build_meta_lines(genome, filter_labels),
        column_header.withColumn("header_no", lit(2)),
    )
    return lines.drop("samples", "filters"), header, [*contig_order(), *position_keys]


def write_vcf(variants: DataFrame, genome: Genome, path: str) -> None:
    """Write a cohort VCF in contig order, with samples sorted by name. Every record must include every sample."""
    lines, header, sort_keys = _build_lines_and_header(variants, genome)
    write_lines(lines, path, sort_keys, header, gzip=True)


def write_vcf_subsets(
    variants: DataFrame, genome: Genome, path: str, subsets: Mapping[str, str]
) -> None:
    """Write several subsets of the records in one pass. `subsets` maps each name to a SQL predicate.

    Each subset is written as the VCF `subset=<name>` under `path`, with the full header even if it is empty.
    """
    matching_subsets = array_compact(
        array(*(when(expr(condition), name) for name, condition in subsets.items()))
    )
    lines, header, sort_keys = _build_lines_and_header(
        variants, genome, matching_subsets.alias("subset")
    )
    header = header.withColumn("subset", explode(lit(list(subsets))))
    write_lines(
        lines.withColumn("subset", explode("subset")),
        path,
        sort_keys,
        header,
        ["subset"],
        gzip=True,
    )


def write_gvcfs(
    records: DataFrame,
    samples: DataFrame,
    genome: Genome,
    path: str,
    whole_files: bool = False,
) -> None:
    """Write variant records and reference blocks in contig order, as one gVCF per row of `samples`.

    Rows with `ref_bases` expand to one record per base. The expansion is deferred until after the sort.
    """
    field_exprs = {name: format_field(name, "g") for name in GENOTYPE_FIELDS} | {
        "min_dp": "cast(min_dp AS string)"
    }
    field_exprs = {key.lower(): field_exprs[key.lower()] for key in _FORMAT_DEFINITIONS}
    is_present = {name: f"{name} IS NOT NULL" for name in field_exprs}
    genotype_columns = f"{_format_column(field_exprs, is_present)}, {_concat_present_fields(field_exprs, is_present)}"
    output_expr = "line_text"
    extra_columns = []
    line_expr = rf"""concat_ws('\t', chrom, pos, '.', ref_allele, array_join(alt_alleles, ','), '.', '.',
        if(size(alt_alleles) = 1 OR end_pos != pos + length(ref_allele) - 1, concat('END=', end_pos), '.'), {genotype_columns})"""
    if "ref_bases" in records.columns:
        line_expr = rf"if(ref_bases IS NULL, {line_expr}, concat_ws('\t', '', {genotype_columns}))"
        extra_columns = ["ref_bases"]
        per_base_expr = rf"concat(chrom, '\t', pos + n, '\t.\t', base, '\t{NON_REF}\t.\t.\tEND=', pos + n, line_text)"
        output_expr = rf"coalesce(array_join(transform(split(ref_bases, ''), (base, n) -> {per_base_expr}), '\n'), line_text)"
    lines = records.alias("g").select(
        *samples.columns,
        "chrom",
        "pos",
        *extra_columns,
        *aliased_columns(line_text=line_expr),
    )
    lines = genome.with_contig(lines)
    sort_keys = [*contig_order(), "pos"]
    header = union_all(
        cross_join_samples(_build_meta_lines(genome), samples),
        derive(
            samples,
            header_no="2",
            line_text=rf"concat('{_COLUMN_HEADER}\t', sample_name)",
        ),
    )
    write_lines(
        lines,
        path,
        sort_keys,
        header,
        samples.columns,
        gzip=True,
        whole_files=whole_files,
        text=output_expr,
    )


def write_relabelled(lines: DataFrame, records: DataFrame, path: str) -> None:
    """Rewrite each VCF in `lines` as its original header followed by `records` with their updated `filters`."""
    header = derive(
        lines.where("startswith(line_text, '#')"),
        header_no="if(startswith(line_text, '#CHROM'), 2, 0)",
    )
    declared_filters = header.selectExpr(
        "file_name", "regexp_extract(line_text, '^##FILTER=<ID=([^,>]*)') AS label"
    )
    used_filters = records.selectExpr(
        "file_name", f"explode({parse_filter_labels()}) AS label"
    )
    new_filter_lines = derive(
        used_filters.subtract(declared_filters),
        header_no="1",
        line_text=f"format_string('{_FILTER_LINE}', label)",
    )
    line_expr = rf"concat_ws('\t', slice(fields, 1, 6), {format_nullable('filters', '.')}, slice(fields, 8, size(fields)))"
    data_lines = records.select(
        "file_name", "line_id", *aliased_columns(line_text=line_expr)
    )
    write_lines(
        data_lines,
        path,
        ["line_id"],
        union_all(header, new_filter_lines),
        ["file_name"],
        gzip=True,
    )
