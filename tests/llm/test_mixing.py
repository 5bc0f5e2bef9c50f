"""Tests for per-source size targets and quality-weighted document sampling."""

import pytest
from pyspark.sql import functions as F

from railtempo.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from railtempo.llm.queries import source_mix
from tests.conftest import LARGE_DATA_CONF, settings
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal
from tests.support.plain import group_by

WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes):
    """Compute per-source targets by capping sources and redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                source
                for source in weights
                if scale * weights[source] > 2 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_on_target(rows_by_source, get_sampled_size):
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(map(get_sampled_size, rows)) - target)
            <= max(row.size for row in rows) / 2
        )
        copy_counts = {get_sampled_size(row) / row.size for row in rows if row.size}
        assert copy_counts <= {0, 1} or copy_counts <= {1, 2}


def test_sample_source_sizes_are_close_to_targets(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(sample_dir)}
    result = source_mix(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(n, len(words(row["text"]))) for n, row in docs_by_id.items()],
    )
    assert_on_target(
        group_by(result, lambda row: docs_by_id[row.doc_id]["source"]),
        lambda row: row.taken,
    )


def test_mix_of_edge_case_rows_and_sources_is_independent_of_partitioning(spark):
    sources = ["a", "a", "a", "B", "é", "\U0001f600", "\uffff", "", None]
    rows = [(n, prose(n, 5 + 7 * n), "en", sources[n % 9]) for n in range(150)]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, *make_edge_case_rows(), (500, None, None, "no words")])
    )
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    with settings(spark, LARGE_DATA_CONF):
        plan = plan_mix(docs_df, weights_df, 1.5, 2).collect()
    assert len(plan) == docs_df.count()
    assert_on_target(
        group_by(plan, lambda row: row.source), lambda row: row.copies * row.size
    )
    assert_passed_through(plan, "size", "target", "copies")
    mixed_df = mix_documents(docs_df.repartition(5), weights_df, 1.5, 2)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in plan for _ in range(row.copies)],
    )


def test_sampling_probability_is_weighted_by_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 100, 'unweighted', 's') AS source", "id % 3 AS kind"
    )
    quality = F.lit([1.0, 4.0, None])[F.col("kind")]
    weights_df = spark.createDataFrame(
        [("s", 1.0), ("absent", 5.0), ("unweighted", None)], WEIGHTS_SCHEMA
    )
    plan_df = plan_mix(docs_df, weights_df, 0.05, 1, F.lit(1), quality)
    counts = {
        (source, kind): count
        for source, kind, count in plan_df.groupBy("source", "kind")
        .sum("copies")
        .collect()
    }
    assert counts["s", 0] + counts["s", 1] == sum(counts.values()) == 1500
    assert 3.2 < counts["s", 1] / counts["s", 0] < 4.6


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df, [1]), 1.5, 2).isEmpty()
