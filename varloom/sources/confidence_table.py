"""Read and write the cohort's per-position confidence table, stored for efficient region queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varloom.operators.intervals import Region
from varloom.operators.ordering import sort_globally


def write_confidence(positions: DataFrame, path: str) -> None:
    """Write Parquet sorted by `chrom` and `pos`, so that region queries can skip data using min/max statistics."""
    sort_globally(positions, "chrom", "pos").write.parquet(path)


def read_confidence(
    spark: SparkSession, path: str, region: Region | None = None
) -> DataFrame:
    """Read the confidence table, optionally filtered to a `(chrom, start_pos, end_pos)` region."""
    positions = spark.read.parquet(path)
    if not region:
        return positions
    chrom, start_pos, end_pos = region
    return positions.where(
        (col("chrom") == chrom) & col("pos").between(start_pos + 1, end_pos)
    )
