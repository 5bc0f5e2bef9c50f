"""Test that PageRank does not collect intermediate DataFrames to the driver."""

import pytest

from railtempo.operators.pagerank import page_rank
from tests.conftest import settings
from tests.support.effort import NO_BROADCAST_CONF, effort_of


def test_iterations_do_not_collect_scores_for_broadcast(spark):
    num_nodes = 20_000
    targets_expr = f"explode(array((id + 1) % {num_nodes}, (id + 1 + pmod(hash(id), {num_nodes - 1})) % {num_nodes}))"
    edges_df = spark.range(num_nodes).selectExpr(
        "id AS source", f"{targets_expr} AS target", "1 AS weight"
    )

    def measure_result_bytes(conf):
        with settings(spark, conf), effort_of(spark) as metrics:
            scores_df = page_rank(spark.range(num_nodes).toDF("node"), edges_df)
            assert scores_df.groupBy().sum("score").first()[0] == pytest.approx(1)
        return metrics.result_bytes

    assert (
        measure_result_bytes({}) - measure_result_bytes(NO_BROADCAST_CONF)
        < 30 * num_nodes
    )
