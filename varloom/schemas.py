"""Schemas of the tables that jobs read and write.

`pos` is 1-based. `start_pos` is 0-based and `end_pos` is the last covered position, so a span
contains the positions with `start_pos < pos <= end_pos`. The `*_id` columns increase in file order.
"""

GENOME_SCHEMA = "tile_id bigint, chrom string, start_pos bigint, bases string"

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"

READS_SCHEMA = (
    "read_name string, sample_name string, mate int, bases string, quals string"
)

RAW_READS_SCHEMA = f"{READS_SCHEMA}, sequenced_at timestamp"

ALIGNMENTS_SCHEMA = """
    aln_id bigint, sample_name string, read_name string, flag int, chrom string, pos bigint,
    mapq int, cigar string, mate_chrom string, mate_pos bigint, tlen bigint, bases string,
    quals string, aux_tags array<string>"""

GVCF_RECORDS_SCHEMA = """
    record_id bigint, sample_name string, chrom string, pos bigint, end_pos bigint,
    ref_allele string, alt_alleles array<string>, gt string, ad array<int>, dp int, min_dp int,
    gq int, pl array<int>, pgt string, pid string, ps bigint, called_at timestamp"""

COHORT_CELLS_SCHEMA = """
    chrom string, pos bigint, sample_name string, ref_allele string, alt_alleles array<string>,
    record_id bigint, dp int, ad array<int>, pl array<int>, pgt string, pid string, ps bigint"""

# The per-sample fields of a VCF record and their types, in output order.
GENOTYPE_FIELDS = {
    "gt": "string",
    "ad": "array<int>",
    "dp": "int",
    "gq": "int",
    "pgt": "string",
    "pid": "string",
    "pl": "array<int>",
    "ps": "bigint",
}

GENOTYPE_SCHEMA = f"struct<sample_name string, {', '.join(f'{name} {data_type}' for name, data_type in GENOTYPE_FIELDS.items())}>"

VARIANTS_SCHEMA = f"""
    record_id bigint, chrom string, pos bigint, variant_id string, ref_allele string,
    alt_alleles array<string>, qual double, filters string, info string, genotypes array<{GENOTYPE_SCHEMA}>"""

KNOWN_SITES_SCHEMA = """
    chrom string, pos bigint, site_name string, ref_allele string, alt_alleles array<string>,
    filters string"""

FILE_LISTING_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, file_text string"
)

# The sixteen fields of an INFO/ANN effect, mapped to their column headers in the result tables.
EFFECT_FIELDS = {
    "allele": "Allele",
    "annotation": "Annotation",
    "impact": "Annotation_Impact",
    "gene_name": "Gene_Name",
    "gene_id": "Gene_ID",
    "feature_type": "Feature_Type",
    "feature_id": "Feature_ID",
    "biotype": "Transcript_BioType",
    "exon_rank": "Rank",
    "hgvs_c": "HGVS.c",
    "hgvs_p": "HGVS.p",
    "cdna_pos": "cDNA.pos",
    "cds_pos": "CDS.pos",
    "aa_pos": "AA.pos",
    "distance": "Distance",
    "errors": "Errors",
}

TABLE_SCHEMAS = {
    "genome": GENOME_SCHEMA,
    "gff_lines": "line_id bigint, line_text string",
    "fasta_lines": LINES_SCHEMA,
    "bed_lines": LINES_SCHEMA,
    "raw_reads": RAW_READS_SCHEMA,
    "alignments": ALIGNMENTS_SCHEMA,
    "gvcf_records": GVCF_RECORDS_SCHEMA,
    "cohort_variants": VARIANTS_SCHEMA,
    "known_sites": KNOWN_SITES_SCHEMA,
    "vcf_lines": LINES_SCHEMA,
    "wide_lines": LINES_SCHEMA,
    "project_files": FILE_LISTING_SCHEMA,
    "clipped_alignments": ALIGNMENTS_SCHEMA,
}


def column_names(flat_schema: str) -> list[str]:
    """Return the column names of a DDL schema string that contains no structs."""
    return [column.split()[0] for column in flat_schema.split(",")]
