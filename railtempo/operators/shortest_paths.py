"""All shortest paths between given node pairs, using balanced bidirectional BFS (Borassi and Natale, 2016).

Each step expands the side whose frontier has the lower total degree. In a graph with hubs, the two searches meet
after visiting a small part of it, usually without expanding the largest hub on the path.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.kept import kept_by_key
from railtempo.operators.tasks import estimate_task_count
from railtempo.storage.scratch import materialize, materialize_with_metric

_VISIT_KEY = ["pair", "side", "node"]
_IS_ACTIVE_FRONTIER = "side = turn AND age = 0"


def _with_next_side(visited: DataFrame) -> DataFrame:
    """Add each meeting node's `share` of the paths or, if the frontiers haven't met, the side to expand as `turn`."""
    node_window = Window.partitionBy("pair", "node")
    pair_window = Window.partitionBy("pair")

    def sum_per_frontier(column: str, window: WindowSpec) -> list[Column]:
        return [
            F.expr(f"sum(if(side = {side} AND age = 0, {column}, NULL))").over(window)
            for side in (0, 1)
        ]

    (source_paths, target_paths), (source_cost, target_cost) = sum_per_frontier(
        "paths", node_window
    ), sum_per_frontier("degree", pair_window)
    total_paths = sum_per_frontier("through", pair_window)[0]
    next_side = F.when(total_paths.isNull(), (target_cost < source_cost).cast("int"))
    path_counts = visited.withColumn("through", source_paths * target_paths)
    return path_counts.withColumns(
        {"share": F.col("through") / total_paths, "turn": next_side}
    ).drop("through")


def _expand_frontier(
    visited: DataFrame, edges: DataFrame, num_partitions: int
) -> DataFrame:
    """Expand the active frontier and keep each side's last two BFS levels. New nodes get `age` 0 and `parents`."""
    frontier = visited.filter(_IS_ACTIVE_FRONTIER).selectExpr(
        *_VISIT_KEY, "struct(node, paths) AS parent"
    )
    neighbours = frontier.join(edges, "node").selectExpr(
        "pair", "side", "neighbour AS node", "degree", "parent"
    )
    # In an undirected graph, an already visited neighbour must be in one of the last two levels.
    recent_visits = visited.filter("turn IS NOT NULL").selectExpr(
        *_VISIT_KEY, "degree", "paths", "age + int(side = turn) AS age"
    )
    return (
        recent_visits.unionByName(neighbours, allowMissingColumns=True)
        .repartition(num_partitions, "pair")
        .groupBy(*_VISIT_KEY, "degree")
        .agg(
            F.coalesce(F.max("paths"), F.sum("parent.paths")).alias("paths"),
            F.coalesce(F.max("age"), F.lit(0)).alias("age"),
            F.when(F.max("age").isNull(), F.collect_list("parent")).alias("parents"),
        )
        .filter("age < 2")
    )


def _backpropagate_shares(steps: list[DataFrame]) -> DataFrame:
    """Propagate shares from the meeting nodes back to both endpoints, in proportion to each parent's path count."""
    node_shares = [
        step.filter("side = 0 AND share IS NOT NULL").select(*_VISIT_KEY, "share")
        for step in steps
    ]
    pending_shares = []
    for step in reversed(steps[1:]):
        shares = reduce(
            DataFrame.union,
            pending_shares,
            step.filter("share IS NOT NULL").select(*_VISIT_KEY, "share"),
        )
        propagated_shares = materialize(
            shares.groupBy(*_VISIT_KEY)
            .agg(F.sum("share").alias("share"))
            .hint("shuffle_hash")
            .join(
                step.filter("parents IS NOT NULL").select(
                    *_VISIT_KEY, "paths", "parents"
                ),
                _VISIT_KEY,
                "left",
            )
            .withColumn("parent", F.explode_outer("parents"))
            .selectExpr(
                "pair",
                "side",
                "coalesce(parent.node, node) AS node",
                "share * coalesce(parent.paths / paths, 1) AS share",
                "parent IS NOT NULL AS moved",
            )
        )
        pending_shares = [propagated_shares.drop("moved")]
        node_shares.append(propagated_shares.filter("moved").drop("moved"))
    return reduce(DataFrame.union, node_shares)


def shortest_path_shares(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `share` of each `pair`'s shortest `source`-`target` paths that pass through each intermediate `node`.

    `edges` holds every edge once in each direction, as `node` and `neighbour`. A pair's endpoints must differ.
    """
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
    endpoints = pairs.select(
        "pair", F.posexplode(F.array("source", "target")).alias("side", "node")
    )
    visited = lookup_join(endpoints, degrees, "node").selectExpr(
        "*", "1D AS paths", "0 AS age"
    )
    steps = []
    with kept_by_key(
        lookup_join(edges, degrees.toDF("neighbour", "degree"), "neighbour"), "node"
    ) as cached_edges:
        while True:
            size_metrics = F.expr(
                f"struct(sum(if({_IS_ACTIVE_FRONTIER}, degree, 0)), count(turn))"
            )
            visited, (frontier_degree, visited_count) = materialize_with_metric(
                _with_next_side(visited), size_metrics
            )
            steps.append(visited)
            if not frontier_degree:
                break
            visited = _expand_frontier(
                visited,
                cached_edges,
                estimate_task_count(
                    pairs.sparkSession, frontier_degree + visited_count
                ),
            )
    return (
        _backpropagate_shares(steps)
        .join(endpoints, ["pair", "node"], "left_anti")
        .select("pair", "node", "share")
    )
