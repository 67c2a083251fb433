"""Store alignments bucketed by sample and genome page, so repeated pileups avoid shuffling reads.

Each row is replicated to every page it overlaps. Pages where a sample has very high coverage are
salted into slices to avoid bucket skew.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from varloom.execution import join_groups
from varloom.functions import derive, aliased_columns
from varloom.functions.cigar import END_POS
from varloom.functions.flags import IS_MAPPED
from varloom.operators.alignments import COLUMNS
from varloom.operators.intervals import with_bins
from varloom.operators.pileup import HOT_PAGE_THRESHOLD, PAGE_SIZE, PAGE_SLICE_KEYS
from varloom.schemas import ALIGNMENTS_SCHEMA
from varloom.storage import Folder

_PAGE_KEYS = ["sample_name", "chrom", "bin"]


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping an external table keeps its files."""
    table_name = f"varloom_pages_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_paged(
    alignments: DataFrame,
    path: str,
    buckets: int | None = None,
    slice_rows: int = HOT_PAGE_THRESHOLD,
) -> None:
    """Write mapped alignments as bucketed Parquet. `buckets` defaults to the number of shuffle partitions."""
    spark = alignments.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paged = with_bins(
        alignments.where(IS_MAPPED).select(*COLUMNS), PAGE_SIZE, ("pos - 1", END_POS)
    )
    hot_pages = (
        paged.groupBy(*_PAGE_KEYS)
        .agg(*aliased_columns(group_size="count(*)"))
        .where(f"group_size > {slice_rows}")
    )
    salt_expr = (
        f"int(coalesce(pmod(xxhash64(aln_id), ceil(group_size / {slice_rows})), 0))"
    )
    salted = derive(
        join_groups(paged, hot_pages, _PAGE_KEYS, "aln_id", how="left"), slice=salt_expr
    ).drop("group_size")
    writer = (
        salted.repartition(buckets, *PAGE_SLICE_KEYS)
        .write.bucketBy(buckets, *PAGE_SLICE_KEYS)
        .sortBy(*PAGE_SLICE_KEYS, "pos")
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=f"{Folder(spark, path).uri}/rows"
        )
    Folder(spark, path).write_json("layout.json", {"buckets": buckets})


def read_paged(spark: SparkSession, path: str) -> DataFrame:
    """Read bucketed alignments with their `bin` and `slice` for a `PagedPileup`. Works from any session."""
    folder = Folder(spark, path)
    bucket_clause = f"CLUSTERED BY ({', '.join(PAGE_SLICE_KEYS)}) INTO {folder.read_json('layout.json')['buckets']} BUCKETS"
    location = f"{folder.uri}/rows".replace("\\", "\\\\").replace("'", "\\'")
    schema_ddl = f"{ALIGNMENTS_SCHEMA}, bin bigint, slice int"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)
