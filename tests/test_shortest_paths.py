"""Test shortest paths between pairs of nodes."""

import random
from itertools import permutations

import pytest

from railtempo.operators.betweenness import betweenness, required_source_count
from railtempo.operators.shortest_paths import shortest_path_shares
from tests.support.compare import collect_rows
from tests.support.effort import effort_of
from tests.support.graphs import exact_betweenness


def test_all_pairs_path_shares_sum_to_exact_betweenness(spark):
    rng, num_nodes = random.Random(1), 30
    directed_edges = {tuple(rng.sample(range(26), 2)) for _ in range(48)} | {
        (26, 27),
        (27, 28),
    }
    edges = sorted(
        directed_edges | {(target, source) for source, target in directed_edges}
    )
    pairs = [
        (pair_id, *pair)
        for pair_id, pair in enumerate(permutations(range(num_nodes), 2))
    ]
    shares_df = shortest_path_shares(
        spark.createDataFrame(pairs, "pair long, source long, target long"),
        spark.createDataFrame(edges, "node long, neighbour long"),
    )
    exact_scores = exact_betweenness(
        {
            node: {target for source, target in edges if source == node}
            for node in range(num_nodes)
        }
    )
    expected = {
        node: value * (num_nodes - 1) * (num_nodes - 2)
        for node, value in exact_scores.items()
        if value
    }
    assert dict(collect_rows(shares_df.groupBy("node").sum("share"))) == pytest.approx(
        expected
    )


def test_betweenness_avoids_full_traversal_per_sample_on_large_graph(spark):
    num_nodes = 5000
    edges_df = spark.range(1, num_nodes).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (node, neighbour)"
    )
    with effort_of(spark) as metrics:
        estimates = dict(
            collect_rows(betweenness(spark.range(num_nodes).toDF("node"), edges_df))
        )
    assert estimates.pop(0) == pytest.approx(1, abs=0.02)
    assert list(estimates.values()) == [0] * (num_nodes - 1)
    assert metrics.shuffled_rows < num_nodes * required_source_count(num_nodes) / 10
