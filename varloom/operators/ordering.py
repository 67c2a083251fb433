"""Ranks and running totals over groups of any size.

A plain window processes each group in a single task. Here the rows are range-partitioned into chunks
of similar size, and the window over the whole group only processes one summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from varloom.execution import checkpoint, materialize_lookup_table
from varloom.functions import derive, aliased_columns

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def sort_globally(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort across partitions, so that output files are globally sorted when read in filename order."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_rank(
    df: DataFrame, name: str, order_by: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank within its group. `keys` must be non-null and `order_by` must have no ties."""
    chunks = _partition_into_chunks(df, keys, order_by)
    preceding_row_count = coalesce(
        F.sum("rows").over(_preceding_chunks_window(keys)), lit(0)
    )
    offsets = (
        chunks.groupBy(*keys, "_chunk")
        .agg(*aliased_columns(rows="count(*)", first_place="min(_place)"))
        .select(
            *keys, "_chunk", (preceding_row_count - col("first_place")).alias("_offset")
        )
    )
    ranked = chunks.join(materialize_lookup_table(offsets), [*keys, "_chunk"])
    return ranked.select(
        *df.columns, *aliased_columns(**{name: "_place + _offset + 1"})
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    **totals: tuple[str, str],
) -> DataFrame:
    """Add running totals that include the current row, given as `name=("sum" or "max", "SQL expression")`."""
    chunks = _partition_into_chunks(df, keys, order_by)
    aggregates = {
        name: f"{function}({value})" for name, (function, value) in totals.items()
    }
    preceding_totals = (
        chunks.groupBy(*keys, "_chunk")
        .agg(*aliased_columns(**aggregates))
        .select(
            *keys,
            "_chunk",
            *(
                expr(f"{function}({name})")
                .over(_preceding_chunks_window(keys))
                .alias(f"_before_{name}")
                for name, (function, _) in totals.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined_totals = {
        name: _COMBINE_TEMPLATES[function].format(name, f"_before_{name}")
        for name, (function, _) in totals.items()
    }
    return (
        chunks.withColumns(
            {name: expr(sql).over(running_window) for name, sql in aggregates.items()}
        )
        .join(checkpoint(preceding_totals), [*keys, "_chunk"])
        .select(*df.columns, *aliased_columns(**combined_totals))
    )


def _partition_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into sorted chunks and checkpoint them, since boundaries can change between evaluations."""
    sorted_df = sort_globally(df, *keys, *order_by)
    return checkpoint(
        derive(
            sorted_df,
            _chunk="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )


def _preceding_chunks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
