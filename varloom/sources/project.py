"""Load project inputs from a directory of Parquet tables or from standard genomics file formats."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varloom.execution import checkpoint, repartition_for_compute
from varloom.operators.genome import Genome
from varloom.schemas import TABLE_SCHEMAS
from varloom.sources.bed import parse_bed
from varloom.sources.fasta import read_genome
from varloom.sources.fastq import fastq_files, read_fastq
from varloom.sources.lines import read_lines
from varloom.sources.read_manifest import ReadManifest, literal_path
from varloom.sources.vcf import read_vcf
from varloom.storage import Folder

CORE_FILE = "core.bed"
MARKER_FILE = "markers.bed"

# Approximate lower bound on the size of Spark's input splits.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass
class Tables:
    """A project directory with a `<name>.parquet` for any of the tables in `varloom.schemas.TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str
    _manifest: ReadManifest = field(init=False, repr=False, compare=False)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. For expensive per-row work, `spread` repartitions tables too small to use all cores."""
        table = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            spread
            and Folder(self.spark, self.path(name)).size()
            < parallelism * _MIN_SPLIT_BYTES
        ):
            return table.repartition(parallelism, table.columns[0])
        return table

    def intervals(self, file_name: str) -> DataFrame:
        return parse_bed(self.read("bed_lines").where(col("file_name") == file_name))

    @cached_property
    def genome(self) -> Genome:
        return Genome(self.read("genome"))

    @property
    def core(self) -> DataFrame:
        """The intervals in which variants are called."""
        return self.intervals(CORE_FILE)

    @property
    def markers(self) -> DataFrame:
        """The intervals of the surveillance gene panel."""
        return self.intervals(MARKER_FILE)

    @property
    def reads(self) -> DataFrame:
        return self.read("raw_reads")

    def read_sets(self, manifest_dir: str) -> dict[str, list]:
        """Return each sample's read count and checksum, scanning only files not yet in the manifest."""
        self._manifest = ReadManifest(self.spark, self.path("raw_reads"), manifest_dir)
        return self._manifest.samples()

    def reads_of(self, sample_names: Sequence[str]) -> DataFrame:
        """Return the reads for the given samples. Call `read_sets` first to load the manifest."""
        return self._manifest.reads_of(sample_names)

    @property
    def gff_lines(self) -> DataFrame:
        return self.read("gff_lines")

    @property
    def known_sites(self) -> DataFrame:
        return self.read("known_sites")


@dataclass
class FileProject:
    """File inputs for a full run: a FASTQ directory, a FASTA, a GFF3, a BED and a VCF of known sites."""

    spark: SparkSession
    fastq: str
    fasta: str
    gff: str
    bed: str
    known_vcf: str | None = None

    def path(self, name: str) -> str:
        """Return the source file path for a table name."""
        paths = {
            "genome": self.fasta,
            "gff_lines": self.gff,
            "bed_lines": self.bed,
            "known_sites": self.known_vcf,
        }
        if not paths.get(name):
            raise ValueError(f"No file was given for {name}")
        return paths[name]

    @cached_property
    def genome(self) -> Genome:
        return Genome(checkpoint(read_genome(self.spark, self.fasta)))

    @cached_property
    def core(self) -> DataFrame:
        return parse_bed(read_lines(self.spark, self.bed))

    @cached_property
    def _files(self) -> dict[str, list]:
        return fastq_files(self.spark, self.fastq)

    def read_sets(self, manifest_dir: str) -> dict[str, list]:
        """Return each sample's file paths, sizes and modification times, which detect changes without a manifest."""
        return self._files

    def reads_of(self, sample_names: Sequence[str]) -> DataFrame:
        """Load and checkpoint the samples' reads, since gzip is not splittable and trimming makes several passes."""
        paths = [
            literal_path(file_info[0])
            for name in sample_names
            for file_info in self._files[name]
        ]
        return checkpoint(
            repartition_for_compute(
                read_fastq(self.spark, paths), "sample_name", "read_name"
            )
        )

    @cached_property
    def gff_lines(self) -> DataFrame:
        return read_lines(self.spark, self.gff)

    @cached_property
    def known_sites(self) -> DataFrame:
        return read_vcf(self.spark, self.path("known_sites"))


Project = Tables | FileProject
