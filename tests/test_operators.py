"""Test generic operators against plain Python, covering the small- and large-group code paths."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtempo.operators.asof import asof_join
from railtempo.operators.betweenness import betweenness, required_source_count
from railtempo.operators.components import connected_components
from railtempo.operators.forest import find_roots
from railtempo.operators.joins import ROWS_PER_SALT, lookup_join, salted_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    running_last,
    running_max,
    running_min,
    running_sum,
)
from railtempo.operators.pagerank import page_rank
from railtempo.operators.ranks import rank_descending
from railtempo.operators.similar_sets import find_similar_sets
from tests.conftest import LARGE_DATA_CONF, settings
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.graphs import exact_betweenness


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


def test_running_aggregates_cover_exactly_the_preceding_rows(spark, either_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), i, rng.choice([None] * 9 + [-i, i]))
        for i in range(300)
    ]
    value_col = F.col("value")
    aggregates = {
        "last": running_last(value_col),
        "total": running_sum(value_col),
        "most": running_max(value_col),
        "least": running_min(value_col),
    }
    expected = []
    for row in rows:
        preceding = [
            value
            for key, i, value in rows
            if key == row[0] and i < row[1] and value is not None
        ]
        aggregated = (
            (preceding[-1], sum(preceding), max(preceding), min(preceding))
            if preceding
            else (None, 0, None, None)
        )
        expected.append((*row, *aggregated))
    df = spark.createDataFrame(rows, "key string, at int, value long")
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["at"], aggregates), expected
    )


def test_ties_share_a_rank_and_nulls_rank_last(spark, either_size):
    df = spark.createDataFrame(
        [(2.0,), (None,), (5.0,), (5.0,), (-1.0,), (None,)], "value double"
    )
    expected = [(5.0, 1), (5.0, 1), (2.0, 3), (-1.0, 4), (None, 5), (None, 5)]
    assert_rows_equal(rank_descending(df, "value", "position"), expected)


@pytest.mark.parametrize(
    "nearest, matches", [(False, [None, 10, 10, 10, 20]), (True, [10, 10, 10, 20, 20])]
)
def test_asof_join(spark, either_size, nearest, matches):
    times = [5, 10, 15, 16, 99]
    probes_df = spark.createDataFrame(
        [("other", 10), *(("key", time) for time in times)], "key string, at long"
    )
    events_df = spark.createDataFrame([("key", 10), ("key", 20)], probes_df.schema)
    matched_df = asof_join(probes_df, events_df, ["key"], "at", nearest=nearest).select(
        "key", "at", "match.at"
    )
    assert_rows_equal(
        matched_df,
        [("other", 10, None), *(("key", *pair) for pair in zip(times, matches))],
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    with settings(spark, skew_conf):
        min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("least"))
        ranges_df = (
            lookup_join(skewed_df, min_ids_df, "key")
            .groupBy("key")
            .agg(F.max(F.col("id") - F.col("least")))
        )
        assert (0, 89_997) in ranges_df.collect()
        assert "skew=true" in ranges_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_distributes_hot_key_and_preserves_all_matches(spark):
    hot_row_count = 8 * ROWS_PER_SALT
    left_df = spark.range(hot_row_count + 1).selectExpr(
        f"id DIV {hot_row_count} AS key", "id AS a"
    )
    right_df = spark.range(6).selectExpr("id % 3 AS key", "id AS b")
    joined_df = salted_join(left_df, right_df, ["key"], "a")
    assert_rows_equal(
        joined_df.select("a", "b"),
        [
            (a, b)
            for a in range(hot_row_count + 1)
            for b in range(6)
            if a // hot_row_count == b % 3
        ],
    )
    assert joined_df.select("salt").distinct().count() == 8


def test_connected_components_on_long_chains(spark):
    node_ids = random.Random(2).sample(range(1000), 401)
    chains = [node_ids[:300], node_ids[300:400], node_ids[400:] * 2]
    edges_df = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)], "a int, b int"
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, min(chain)) for chain in chains for node in set(chain)],
    )


def test_find_roots_on_deep_chain_and_wide_star(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, 500) for node in range(501, 600)]
    parents_df = spark.createDataFrame(
        [(0, None), (500, None), *chain, *star], "node int, parent int"
    )
    expected = [(node, 0, node) for node in range(300)] + [
        (node, 500, int(node > 500)) for node in range(500, 600)
    ]
    assert_rows_equal(find_roots(parents_df), expected)


@pytest.mark.parametrize(
    "links", [[], [(0, 1), (1, 0)], [*pairwise(range(40)), (39, 30), (45, 0), (46, 0)]]
)
def test_pagerank_meets_error_bound_in_worst_cases_for_extrapolation(spark, links):
    num_nodes = 50
    transitions = np.zeros((num_nodes, num_nodes))
    for link in links:
        transitions[link] = 1
    transitions[transitions.sum(axis=1) == 0] = 1 / num_nodes
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    edges_df = spark.createDataFrame(
        [(*link, 1) for link in links], "source long, target long, weight long"
    )
    scores_df = page_rank(spark.range(num_nodes).toDF("node"), edges_df)
    assert dict(collect_rows(scores_df)) == pytest.approx(
        dict(enumerate(exact_scores)), rel=1e-3
    )


def random_graph(spark, tree_size, num_extra_edges):
    """Return nodes, edges and exact betweenness for a random tree with extra edges and one isolated node."""
    rng = random.Random(tree_size)
    neighbours = {str(node): set() for node in range(tree_size + 1)}
    tree_edges = [(node, rng.randrange(node)) for node in range(1, tree_size)]
    for source, target in tree_edges + [
        rng.sample(range(tree_size), 2) for _ in range(num_extra_edges)
    ]:
        neighbours[str(source)].add(str(target))
        neighbours[str(target)].add(str(source))
    edges = [
        (node, target) for node, targets in neighbours.items() for target in targets
    ]
    nodes_df = spark.createDataFrame([(node,) for node in neighbours], "node string")
    return (
        nodes_df,
        spark.createDataFrame(edges, "node string, neighbour string"),
        exact_betweenness(neighbours),
    )


def test_betweenness_from_all_sources_is_exact(spark):
    nodes_df, edges_df, exact_scores = random_graph(spark, 40, 15)
    assert_rows_equal(betweenness(nodes_df, edges_df), exact_scores.items())
    assert required_source_count(10**9) < 10_000


def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, either_size
):
    rng = random.Random(4)
    base_sets = [
        {"hub", *map(str, rng.sample(range(25), rng.randint(0, 12)))} for _ in range(12)
    ]
    sets = {
        f"{n:02}": rng.choice(base_sets)
        | set(map(str, rng.sample(range(25), rng.randint(0, 2))))
        for n in range(70)
    }
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 10 * intersection >= 7 * union
    ]
    members_df = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]],
        "set string, item string",
    )
    assert_rows_equal(find_similar_sets(members_df, Fraction(7, 10)), expected)
