"""Jobs for the reference genome, gene models and target regions."""

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import checkpoint, run_in_parallel, save
from varloom.operators import transcripts
from varloom.operators.genome import fetch_regions
from varloom.operators.intervals import with_merged_span
from varloom.operators.seeds import build_family_report, build_seed_index, seed_table
from varloom.plans.genome_files import write_genome_files
from varloom.sources import gff
from varloom.sources.bed import malformed_bed_lines, parse_bed, write_bed
from varloom.sources.fasta import parse_fasta
from varloom.sources.lines import quarantine
from varloom.sources.project import Tables
from varloom.sources.tsv import write_table
from varloom.storage import resolve_output_folder


def prepare_reference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genome as FASTA with the sidecar files other tools expect: dictionary, index and gene BED.

    The FASTA is validated by reading it back before the job ends. Returns a summary of each contig.
    """
    tables = Tables(spark, data_dir)
    return write_genome_files(
        tables.genome, tables.gff_lines, resolve_output_folder(spark, out_dir, "genome")
    )


def read_fasta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of the provider's FASTA files into complete sequences.

    Returns one row per header line, including headers with a duplicate name or no sequence.
    """
    return parse_fasta(Tables(spark, data_dir).read("fasta_lines"))


def read_gff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the gene models into a typed table so downstream jobs do not have to parse text.

    Returns one row per feature line. The saved table also includes all attributes. Malformed lines are
    quarantined.
    """
    lines = Tables(spark, data_dir).read("gff_lines", spread=True)
    folder = resolve_output_folder(spark, out_dir, "features")
    features, _ = run_in_parallel(
        spark,
        lambda: save(gff.parse_gff(lines), f"{folder}/features"),
        lambda: quarantine(gff.malformed_gff_lines(lines), f"{folder}/quarantine"),
    )
    return features.drop("attributes")


def read_bed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the target regions and annotate each with its merged span.

    An interval's merged span covers its chain of overlapping or adjacent intervals in the same file.
    Malformed lines are quarantined.
    """
    lines = Tables(spark, data_dir).read("bed_lines")
    quarantine(
        malformed_bed_lines(lines),
        f"{resolve_output_folder(spark, out_dir, 'intervals')}/quarantine",
    )
    return with_merged_span(parse_bed(lines), ["file_name", "chrom"])


def fetch_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the reference sequence of every BED interval, e.g. for primer design or panel validation.

    Bases come from the plus strand with case preserved. `is_complete` is false if the interval extends
    past the end of the reference.
    """
    tables = Tables(spark, data_dir)
    return fetch_regions(
        parse_bed(tables.read("bed_lines")).select(
            "line_id", "chrom", "start_pos", "end_pos"
        ),
        tables.genome,
    )


def gff_to_bed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = gff.GENE_FEATURE,
) -> DataFrame:
    """Write the genes as a sorted BED file for use with interval tools.

    A feature is kept if `pattern` occurs anywhere in its BED line. Returns the written lines.
    """
    bed_df = gff.gff_to_bed(Tables(spark, data_dir).gff_lines, pattern)
    write_bed(bed_df, f"{resolve_output_folder(spark, out_dir, 'genes')}/genes.bed")
    return bed_df.select(
        "line_id",
        "line_no",
        "chrom",
        "start_pos",
        "end_pos",
        "feature_type",
        "bed_text",
    )


def build_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each transcript's exons, coding spans and spliced coding sequence from the GFF.

    Variants are annotated against these transcript models.
    """
    tables = Tables(spark, data_dir)
    return transcripts.build_transcripts(gff.parse_gff(tables.gff_lines), tables.genome)


def build_annotation_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transcript table and validate it against the provider's CDS and protein sequences.

    A mismatch usually means the genome and gene models come from different releases. Returns one row
    per coding transcript. Transcripts that fail validation are also written to a separate file.
    """
    folder = resolve_output_folder(spark, out_dir, "annotation-database")
    transcripts_df, fasta_df = run_in_parallel(
        spark,
        lambda: save(build_transcripts(spark, data_dir), f"{folder}/transcripts"),
        lambda: checkpoint(read_fasta(spark, data_dir)),
    )
    expected_dfs = fasta_df.where("file_name = 'cds.fa'"), fasta_df.where(
        "file_name = 'protein.fa'"
    )
    validation_df = checkpoint(
        transcripts.check_transcripts(transcripts_df, *expected_dfs)
    )
    failed_df = validation_df.where(
        "cds_status != 'match' OR protein_status != 'match' OR NOT is_complete"
    )
    write_table(failed_df, f"{folder}/failed_checks.tsv", ["transcript_id"])
    return validation_df


def build_seed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seed index used for read mapping, so it only has to be built once per genome.

    Frequent k-mers are stored as repeat families. Returns every position with its k-mer, excluding
    k-mers with more than 500 occurrences.
    """
    folder = resolve_output_folder(spark, out_dir, "seeds")
    return seed_table(
        build_seed_index(Tables(spark, data_dir).genome, path=f"{folder}/index")
    )


def repeat_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Locate the genome's repeat families, where reads are hard to map and variant calls are least reliable.

    Returns one row per family and contig, with the consensus, the copy count and the extent of the copies.
    """
    folder = resolve_output_folder(spark, out_dir, "families")
    return build_family_report(
        build_seed_index(Tables(spark, data_dir).genome, path=f"{folder}/index")
    )
