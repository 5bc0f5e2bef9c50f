"""Betweenness centrality, exact (Brandes, 2001) or estimated from sampled node pairs (Riondato and Upfal, 2016)."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_sum
from railtempo.operators.shortest_paths import shortest_path_shares
from railtempo.storage.scratch import (
    keeping_only_result,
    materialize,
    materialize_with_metric,
)

ABSOLUTE_ERROR = 0.02
RELATIVE_ERROR = 0.1
FAILURE_CHANCE = 0.001

# Like a sampled source, a sampled pair gives each node an unbiased estimate in [0, 1], so one pair per source would
# satisfy the error bounds. Additional pairs help distinguish low-centrality nodes.
PAIRS_PER_SOURCE = 8


def required_source_count(nodes: int) -> int:
    """Return the number of sources needed to keep all estimates within the error bounds, by Bernstein's inequality.

    The sample size grows logarithmically with the node count. Graphs with fewer nodes than that are computed exactly.
    """
    worst_case_centrality = ABSOLUTE_ERROR / RELATIVE_ERROR
    tolerance = ABSOLUTE_ERROR + RELATIVE_ERROR * worst_case_centrality
    decay_rate = tolerance**2 / (2 * worst_case_centrality + 2 * tolerance / 3)
    return min(
        nodes, math.ceil(math.log(2 * max(nodes, 1) / FAILURE_CHANCE) / decay_rate)
    )


def _accumulate_dependencies(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute Brandes dependencies by BFS from all sources at once, with one shuffle per level in each direction."""

    def propagate(
        level: DataFrame, message: Column, *visited_levels: DataFrame
    ) -> DataFrame:
        """Sum each node's messages from neighbours in `level` as `received`, with its `paths` if in `visited_levels`."""
        messages = lookup_join(level, edges, "node").select(
            "source", F.col("neighbour").alias("node"), message.alias("received")
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            visited_levels,
            messages,
        )
        return combined.groupBy("source", "node").agg(
            F.sum("received").alias("received"), F.max("paths").alias("paths")
        )

    paths = F.col("paths")
    received = F.col("received")
    levels = [
        sources.select(F.col("node").alias("source"), "node", F.lit(1.0).alias("paths"))
    ]
    while True:
        # In an undirected graph, any visited neighbour must be in one of the last two levels.
        unvisited = propagate(levels[-1], paths, *levels[-2:]).filter(paths.isNull())
        level, level_size = materialize_with_metric(
            unvisited.select("source", "node", received.alias("paths")), F.count("*")
        )
        if not level_size:
            break
        levels.append(level)

    dependency_levels = [levels[-1].withColumn("dependency", F.lit(0.0))]
    for level in reversed(levels[1:-1]):
        contributions = propagate(
            dependency_levels[-1], (1 + F.col("dependency")) / paths, level
        ).filter(paths.isNotNull())
        dependency = paths * F.coalesce(received, F.lit(0.0))
        dependency_levels.append(
            materialize(
                contributions.select(*level.columns, dependency.alias("dependency"))
            )
        )
    return reduce(DataFrame.unionByName, dependency_levels)


def _sample_node_pairs(
    spark: SparkSession, node_count: int, pair_count: int
) -> DataFrame:
    """Sample independent pairs of distinct zero-based node IDs, deterministically across runs."""
    source = F.pmod(F.xxhash64("id", F.lit(0)), F.lit(node_count))
    target = (
        source + 1 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(node_count - 1))
    ) % node_count
    return (
        spark.range(pair_count)
        .select("id", source, target)
        .toDF("pair", "source", "target")
    )


@keeping_only_result
def betweenness(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `betweenness`: the fraction of shortest paths between other nodes that pass through it.

    `edges` (`node`, `neighbour`) must contain every edge between `nodes` once in each direction. Graphs no larger
    than the required sample size are computed exactly, using every node as a source. Larger graphs use sampled node
    pairs, since each single-source search would traverse the whole graph. Node names map to integer IDs internally.
    """
    node_ids = with_running_aggregates(
        nodes.select(F.col("node").alias("name")),
        [],
        ["name"],
        {"node": running_sum(F.lit(1))},
    )
    node_ids, node_count = materialize_with_metric(node_ids, F.count("*"))
    if node_count < 3:
        return node_ids.select("name", F.lit(0.0)).toDF("node", "betweenness")
    for endpoint in ("node", "neighbour"):
        edges = lookup_join(
            edges.withColumnRenamed(endpoint, "name"),
            node_ids.toDF("name", endpoint),
            "name",
        ).drop("name")

    if required_source_count(node_count) == node_count:
        pair_count = node_count * (node_count - 1)
        dependencies = _accumulate_dependencies(materialize(edges), node_ids)
    else:
        pair_count = PAIRS_PER_SOURCE * required_source_count(node_count)
        pairs = _sample_node_pairs(nodes.sparkSession, node_count, pair_count)
        dependencies = shortest_path_shares(
            pairs, materialize(edges)
        ).withColumnRenamed("share", "dependency")
    totals = dependencies.groupBy("node").agg(F.sum("dependency").alias("dependency"))
    scale = node_count / (node_count - 2) / pair_count
    estimate = F.least(F.coalesce("dependency", F.lit(0.0)) * scale, F.lit(1.0))
    return (
        node_ids.join(totals, "node", "left")
        .select("name", estimate)
        .toDF("node", "betweenness")
    )
