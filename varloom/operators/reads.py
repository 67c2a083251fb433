"""Validate, deduplicate and pair raw reads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr

from varloom.functions import derive, aliased_columns
from varloom.functions.text import matches

PAIR = ["sample_name", "read_name"]
READ_KEYS = [*PAIR, "mate"]

READ_STATUS = f"""CASE
    WHEN bases IS NULL OR quals IS NULL THEN 'truncated'
    WHEN length(bases) != length(quals) THEN 'length_mismatch'
    WHEN NOT {matches("bases", "[ACGTNacgtn]*")} THEN 'bad_bases'
    WHEN NOT {matches("quals", "[!-~]*")} THEN 'bad_quals'
    ELSE 'ok' END"""
IS_VALID = f"({READ_STATUS} = 'ok')"


def valid_reads(reads: DataFrame) -> DataFrame:
    """Return the well-formed reads with uppercased bases. Duplicates are not removed."""
    return reads.where(IS_VALID).selectExpr(
        *READ_KEYS, "upper(bases) AS bases", "quals"
    )


def invalid_reads(reads: DataFrame) -> DataFrame:
    """Return the malformed reads, each with its first failed validation check as `status`."""
    return reads.where(f"NOT {IS_VALID}").select(
        *READ_KEYS, "bases", "quals", *aliased_columns(status=READ_STATUS)
    )


def pair_reads(reads: DataFrame) -> DataFrame:
    """Return one row per pair, with `mate_1` and `mate_2` as structs of bases and quals, null if absent.

    Reads are deduplicated in the same shuffle, with map-side aggregation reducing heavily duplicated ones.
    """
    mate_aggs = {
        f"mate_{mate}": f"max(if(mate = {mate}, struct(bases, quals), NULL))"
        for mate in (1, 2)
    }
    return reads.groupBy(*PAIR).agg(*aliased_columns(**mate_aggs))


def unpair_reads(pairs: DataFrame) -> DataFrame:
    """Explode pairs into one row per read. Mates stay in one partition, so regrouping them needs no shuffle."""
    mates_array = "array(struct(1 AS mate, mate_1 AS content), struct(2 AS mate, mate_2 AS content))"
    other_columns = [name for name in pairs.columns if name not in ("mate_1", "mate_2")]
    return (
        pairs.selectExpr(*other_columns, f"inline({mates_array})")
        .where("content IS NOT NULL")
        .select(*other_columns, "mate", "content.*")
    )


def deduplicate_reads(reads: DataFrame) -> DataFrame:
    """Return the valid reads, deduplicated by read key, with uppercased bases."""
    return unpair_reads(pair_reads(valid_reads(reads)))


def audit_reads(reads: DataFrame) -> DataFrame:
    """Return one row per read key, with its number of `copies`, its `status`, and whether it has a valid mate."""
    deduplicated = reads.groupBy(*READ_KEYS).agg(
        *aliased_columns(content="max(struct(bases, quals))", copies="count(*)")
    )
    reads_with_status = derive(
        deduplicated.select(*READ_KEYS, "content.*", "copies"), status=READ_STATUS
    )
    valid_read_count = expr("count_if(status = 'ok')").over(Window.partitionBy(*PAIR))
    return reads_with_status.withColumn(
        "has_mate", valid_read_count > expr("if(status = 'ok', 1, 0)")
    )
