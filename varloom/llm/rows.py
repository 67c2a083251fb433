"""Helpers for attaching results to documents that may have extra columns or duplicate IDs."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from varloom.execution import broadcast_if_small, checkpoint_with_metrics, total_bytes
from varloom.functions import aliased_columns

# Unique sort key for `summarize_documents` rows: ID (nulls last), then text hash, then row number.
KEEP_PRIORITY_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, row_no)"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = docs.withColumn(temp_col, struct)
    return df.withColumns(
        {name: df[temp_col][name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def summarize_documents(docs: DataFrame, **columns: Column) -> tuple[DataFrame, int]:
    """Scan the texts once and return a small checkpointed summary per document, plus the approximate row count.

    Each row has `columns`, a unique `row_no`, and the keys `doc_id` and `text_hash` for joining back to `docs`.
    """
    summaries = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        *(column.alias(name) for name, column in columns.items()),
    )
    summaries, metrics = checkpoint_with_metrics(
        summaries.withColumn("row_no", monotonically_increasing_id()), rows="count(1)"
    )
    return summaries, metrics["rows"]


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept in `keep_flags` (doc_id, text_hash, kept), with all their columns.

    Rows with the same ID and text are deduplicated to one arbitrary row. Only rejected or duplicated keys
    are joined, so the texts are not shuffled as long as those keys are small enough to broadcast.
    """
    flagged_keys = (
        keep_flags.groupBy(col("doc_id").alias("id"), "text_hash")
        .agg(*aliased_columns(rows="count(1)", stays="bool_or(kept)"))
        .where("rows > 1 OR NOT stays")
        .drop("rows")
    )
    flagged_keys, metrics = checkpoint_with_metrics(
        flagged_keys, size=total_bytes(flagged_keys), repeated="count_if(stays)"
    )

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        join_condition = docs["doc_id"].eqNullSafe(keys_df["id"]) & (
            xxhash64(docs["text"]) == keys_df["text_hash"]
        )
        return docs.join(
            broadcast_if_small(keys_df, metrics["size"]), join_condition, how
        )

    unflagged_docs = join_docs(flagged_keys, "left_anti")
    if not metrics["repeated"]:
        return unflagged_docs
    return unflagged_docs.union(
        join_docs(flagged_keys.where("stays"), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
