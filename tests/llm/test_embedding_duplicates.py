"""Test that tiled similarity search with distance bounds finds the same links as brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from railtempo.llm.embedding_duplicates import cluster_embeddings, find_reachable_cells
from tests.conftest import settings
from tests.llm.corpus import (
    assert_passed_through,
    min_component_ids,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(rows, threshold):
    def normalize(vector):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = [
        normalize(vector) if label is not None else None for _, vector, label in rows
    ]
    valid_indices = [i for i, vector in enumerate(unit_vectors) if vector is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, min_component_ids(ids, edges)
        )
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "tile_rows"), [(48, 0.98, 16), (3, 0.995, 40)]
)
def test_links_and_components_match_brute_force(spark, length, threshold, tile_rows):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(40, length))
    noise = math.sqrt(1 - threshold) * rng.normal(size=(500, length))
    vectors = (
        centroids[np.append(np.zeros(170, int), rng.integers(40, size=330))] + noise
    )
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors.tolist())]
    base_vector = rows[1][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * length,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
    ]
    rows += [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2, 600)]
    rows += [
        rows[1],
        (1, rows[300][1], rows[300][2]),
        (None, base_vector, 0),
        (700, base_vector, None),
        (701, base_vector, None),
    ]
    rows += [
        (-1, [1e200 * value for value in base_vector], 0),
        (702, [1e-200 * value for value in base_vector], 0),
    ]
    rows += [(703, [1.0, 2.0], 0), (704, [2.0, 4.01], 0), (None, [5.0], 9)]

    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    result = cluster_embeddings(df, threshold, tile_rows).collect()
    expected = brute_force_duplicates(rows, threshold)
    assert_rows_equal(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result],
        expected,
    )
    assert_passed_through(result, "n_links", "component_id", "kept")
    assert len({row[1] for row in expected}) > 20


def test_finds_all_links_with_skewed_labels(spark):
    rng = np.random.default_rng(1)
    labels = [0] * 300 + [1] * 1100
    rows = [(i, rng.normal(size=4).tolist(), label) for i, label in enumerate(labels)]
    # The labels have split depths of 1 and 3, and some Arrow batches contain only rows from the smaller label.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = cluster_embeddings(
            spark.createDataFrame(rows, SCHEMA), 0.98, tile_rows=200
        ).collect()
    assert_rows_equal(
        [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result],
        brute_force_duplicates(rows, 0.98),
    )


def test_cell_assignment_is_independent_of_other_vector_depths():
    offsets = np.random.default_rng(0).normal(scale=1 / 8, size=(60, 4))
    depths = np.tile([-1, 0, 1, 2, 4], 12)
    home_cells, row_indices, cells = find_reachable_cells(offsets, depths, 0.04)
    for row in range(60):
        (home_cell,), _, single_row_cells = find_reachable_cells(
            offsets[[row]], depths[[row]], 0.04
        )
        assert (home_cells[row], sorted(cells[row_indices == row])) == (
            home_cell,
            sorted(single_row_cells),
        )


def test_probes_exactly_home_and_lower_cells_within_distance_bound():
    offsets = np.random.default_rng(0).normal(scale=1 / 8, size=(50, 10))
    home_cells, row_indices, cells = find_reachable_cells(
        offsets, np.full(50, 10), 0.04
    )
    sign_bits = np.arange(2**10)[:, None] >> np.arange(9, -1, -1) & 1
    squared_distances = (
        (sign_bits != (offsets > 0)[:, None]) * offsets[:, None] ** 2
    ).sum(axis=2)
    assert home_cells.tolist() == squared_distances.argmin(axis=1).tolist()
    pairs_within_bound = np.argwhere(squared_distances <= 0.04)
    assert sorted(zip(row_indices, cells)) == [
        (row, cell) for row, cell in pairs_within_bound if cell <= home_cells[row]
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(spark.createDataFrame([], SCHEMA)).isEmpty()
