"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of n nodes converges in about log n steps. Adjacency lists are never collected: each
node's minimum neighbour is computed by aggregation and joined back, with salting for high-degree nodes.
"""

from pyspark.sql import DataFrame

from varloom.execution import (
    ROWS_PER_SLICE,
    checkpoint,
    checkpoint_with_metrics,
    join_groups,
    total_bytes,
)
from varloom.functions import aliased_columns


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with `root`, the smallest node ID in its connected component.

    `edges` must have non-null long columns `a` and `b`. Nodes with only self-loops are omitted.
    """
    spark = edges.sparkSession
    edges, metrics = checkpoint_with_metrics(_deduplicate_edges(edges), rows="count(1)")
    # There are many iterations and usually few edges, so size partitions by edge count to limit task overhead.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        2 * metrics["rows"] // int(spark.conf.get(*ROWS_PER_SLICE)),
    )
    while True:
        bidirectional_edges = edges.coalesce(num_partitions).selectExpr(
            "stack(2, a, b, b, a) AS (node, other)"
        )
        nodes = _find_min_neighbours(bidirectional_edges).coalesce(num_partitions)
        # Converged when all components are stars: every node has either no smaller neighbour or only one neighbour.
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            size=total_bytes(nodes),
            unsettled="count_if(root < node AND group_size > 1)",
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")
        larger_neighbours = join_groups(
            bidirectional_edges.where("other > node"),
            nodes,
            ["node"],
            "other",
            metrics["size"],
        )
        large_star_edges = checkpoint(
            larger_neighbours.selectExpr("other AS node", "root AS other")
            .distinct()
            .coalesce(num_partitions)
        )
        smaller_neighbours = join_groups(
            large_star_edges,
            _find_min_neighbours(large_star_edges).coalesce(num_partitions),
            ["node"],
            "other",
        )
        edges = _deduplicate_edges(
            smaller_neighbours.selectExpr(
                "if(other = root, node, other) AS a", "root AS b"
            )
        )
        edges = checkpoint(edges.coalesce(num_partitions))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate undirected edges."""
    return (
        edges.where("a != b")
        .select(*aliased_columns(a="greatest(a, b)", b="least(a, b)"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        *aliased_columns(root="min(least(node, other))", group_size="count(1)")
    )
