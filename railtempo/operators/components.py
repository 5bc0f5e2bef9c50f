"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.storage.scratch import materialize_with_metric


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def _find_min_neighbors(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(edges, _find_min_neighbors(edges, "low"), "low", "left")
    return _merged(
        joined.select(
            "high",
            F.coalesce("least", "low").alias("low"),
            F.isnotnull("least").alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("low") == F.col("least")
    return _merged(
        lookup_join(edges, _find_min_neighbors(edges, "high"), "high").select(
            F.when(is_min_neighbour, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("least").alias("low"),
            (F.col("moved") | ~is_min_neighbour).alias("moved"),
        )
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges `(a, b)` with `component`, the smallest node in its component.

    A self-loop only declares the node. The number of iterations grows with the logarithm of a component's size,
    not with its diameter, and no step collects a node's adjacency list.
    """
    input_edges, changed_count = materialize_with_metric(
        input_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct(),
        F.count_if(F.col("high") != F.col("low")),
    )
    edges = input_edges.filter(F.col("high") != F.col("low"))
    while changed_count:
        edges, changed_count = materialize_with_metric(
            _small_star(_large_star(edges)), F.count_if("moved"), replacing=edges
        )
    nodes = input_edges.select(
        F.explode(F.array("high", "low")).alias("node")
    ).distinct()
    return nodes.join(
        edges.select(F.col("high").alias("node"), "low"), "node", "left"
    ).select("node", F.coalesce("low", "node").alias("component"))
