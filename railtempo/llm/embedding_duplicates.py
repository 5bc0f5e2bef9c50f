"""Exact near-duplicate detection for embeddings, using tiled comparisons in principal component (PCA) order.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates the variance in the
leading dimensions. That ordering is used in two ways:

- The signs of the leading coordinates partition each label's vectors into cells of about one tile. A vector probes
  only the cells within the distance implied by the threshold.
- Each tile accumulates dot products a few dimensions at a time. The remainder of a dot product is bounded by the
  product of the two suffix norms, so a vector is pruned as soon as none of its pairs can reach the threshold, and
  the tile exits early when no vectors remain.

Each tile returns edge counts and a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.llm.batches import list_array_to_matrix, matrix_to_list_array
from railtempo.llm.tables import pack_row, materialize_and_free_shuffles, unpack_row
from railtempo.llm.tiles import (
    group_by_tile,
    assign_tiles,
    assign_component_ids,
    union_roots,
)
from railtempo.operators.joins import lookup_join

TILE_ROWS = 2048
# The axes matrix is sent to every task, so cap it at this number squared of entries. Longer vectors aren't rotated.
MAX_ROTATED_LENGTH = 4096

_MAX_DEPTH = 32
_PROBE_BATCH_SIZE = 256
# Pruning bounds are relaxed by far more than the rotation's rounding error, so they never discard a true match.
_TOLERANCE = 1e-9
_GROUP_KEYS = ["label", "length"]
_CELL_KEYS = [*_GROUP_KEYS, "cell"]


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to float64 and rescale so that squaring can't overflow or underflow. Power-of-two scaling is exact."""
    matrix = list_array_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _project_onto_axes(
    matrix: np.ndarray, axes: np.ndarray | None = None
) -> np.ndarray:
    """L2-normalize the vectors, and project them onto `axes` if given and the dimensions match."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        unit_vectors @ axes
        if axes is not None and len(axes) == matrix.shape[1]
        else unit_vectors
    )


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray | None:
    """Return the covariance eigenvectors for unit vectors of the most common dimension, by descending variance."""
    num_dims = (
        nodes.filter(F.col("length") <= MAX_ROTATED_LENGTH)
        .agg(F.mode("length", True))
        .first()[0]
    )
    if num_dims is None:
        return None

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a constant 1 to each vector so that the Gram matrix also holds the sums and the count.
        padded = (
            np.pad(
                _project_onto_axes(_rescale_vectors(batch["vector"])),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            for batch in batches
        )
        gram_matrix = sum(matrix.T @ matrix for matrix in padded)
        if np.ndim(gram_matrix):
            yield pa.record_batch(
                {"entry": np.arange(gram_matrix.size), "value": gram_matrix.ravel()}
            )

    partial_sums = (
        nodes.filter(F.col("length") == num_dims)
        .select("vector")
        .mapInArrow(compute_moments, "entry long, value double")
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    gram_matrix = totals["value"].to_numpy().reshape(num_dims + 1, -1)
    moments = gram_matrix / gram_matrix[-1, -1]
    return np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )[1][:, ::-1].copy()


def find_reachable_cells(
    offsets: np.ndarray, depths: np.ndarray, max_sq_distance: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's home cell, and the (row, cell) pairs within `max_sq_distance` where cell <= home cell.

    A cell id encodes the signs of the first `depths` offsets from the centroid. Flipping a sign adds that offset's
    square to the squared distance. A row's cells don't depend on other rows, so ids are consistent across batches.
    """
    rows = np.arange(len(offsets))
    home_cells = np.zeros_like(rows)
    cells = np.zeros_like(rows)
    sq_distances = np.zeros(len(rows))
    for axis in range(depths.max(initial=0)):
        should_split = axis < depths
        home_cells = np.where(
            should_split, 2 * home_cells + (offsets[:, axis] > 0), home_cells
        )
        cells = np.where(should_split[rows], 2 * cells + home_cells[rows] % 2, cells)
        flipped_sq_distances = sq_distances + offsets[rows, axis] ** 2
        should_probe = (
            should_split[rows]
            & (flipped_sq_distances <= max_sq_distance)
            & (cells ^ 1 < home_cells[rows])
        )
        rows = np.append(rows, rows[should_probe])
        cells = np.append(cells, cells[should_probe] ^ 1)
        sq_distances = np.append(sq_distances, flipped_sq_distances[should_probe])
    return home_cells, rows, cells


def _assign_cells(
    nodes: DataFrame, axes: np.ndarray | None, threshold: float, tile_rows: int
) -> DataFrame:
    """Index each node in its home `cell`, and add probes (`is_guest`) there (`at_home`) and in reachable lower cells."""

    @F.arrow_udf("array<double>")
    def get_leading_coordinates(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        coordinates = np.zeros((len(vectors), _MAX_DEPTH))
        for length in np.unique(lengths):
            mask = lengths == length
            coordinates[mask, :length] = _project_onto_axes(
                _rescale_vectors(vectors.filter(mask)), axes
            )[:, :_MAX_DEPTH]
        return matrix_to_list_array(coordinates)

    def emit_assignments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PROBE_BATCH_SIZE):
                chunk = batch.slice(start, _PROBE_BATCH_SIZE)
                offsets = list_array_to_matrix(chunk["leading"]) - list_array_to_matrix(
                    chunk["centre"]
                )
                home_cells, rows, cells = find_reachable_cells(
                    offsets, chunk["depth"].to_numpy(), 2 - 2 * threshold + _TOLERANCE
                )
                rows = np.append(np.arange(len(chunk)), rows)
                cells = np.append(home_cells, cells)
                assignments = {
                    "cell": cells,
                    "is_guest": np.arange(len(rows)) >= len(chunk),
                    "at_home": cells == home_cells[rows],
                }
                yield pa.record_batch({"node": chunk["node"].take(rows), **assignments})

    projected = materialize_and_free_shuffles(
        nodes.select(
            "node", *_GROUP_KEYS, get_leading_coordinates("vector").alias("leading")
        )
    )
    depth = F.least(
        F.ceil(F.log2(F.count("*") / tile_rows)), F.col("length"), F.lit(_MAX_DEPTH)
    )
    centroid = F.array(*(F.avg(F.col("leading")[axis]) for axis in range(_MAX_DEPTH)))
    groups = materialize_and_free_shuffles(
        projected.groupBy(*_GROUP_KEYS).agg(
            depth.alias("depth"), centroid.alias("centre")
        )
    )
    return lookup_join(projected, groups, _GROUP_KEYS).mapInArrow(
        emit_assignments, "node long, cell long, is_guest boolean, at_home boolean"
    )


def _compute_suffix_norms(unit_vectors: np.ndarray) -> np.ndarray:
    """Return, for each vector and dimension, the L2 norm of the coordinates from that dimension onward."""
    return np.sqrt(
        np.pad(unit_vectors**2, ((0, 0), (0, 1)))[:, ::-1].cumsum(axis=1)[:, ::-1]
    )


def _prune_candidates(
    unit_vectors: np.ndarray,
    suffix_norms: np.ndarray,
    probes: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probes and candidates in at least one pair whose similarity upper bound reaches the threshold."""
    dot_products = np.zeros((len(probes), len(candidates)))
    start_dim = 0
    while start_dim < unit_vectors.shape[1] and len(probes):
        end_dim = min(max(2 * start_dim, 16), unit_vectors.shape[1])
        dot_products += (
            unit_vectors[probes, start_dim:end_dim]
            @ unit_vectors[candidates, start_dim:end_dim].T
        )
        can_match = (
            dot_products
            + np.outer(suffix_norms[probes, end_dim], suffix_norms[candidates, end_dim])
            >= threshold - _TOLERANCE
        )
        row_mask = can_match.any(axis=1)
        column_mask = can_match.any(axis=0)
        probes = probes[row_mask]
        candidates = candidates[column_mask]
        dot_products = dot_products[np.ix_(row_mask, column_mask)]
        start_dim = end_dim
    return probes, candidates


def _compare_tile(
    tile: pa.Table, axes: np.ndarray | None, threshold: float
) -> pa.Table:
    """Return each matched `node` with its matching row count (`links`) and component `root` within the tile."""
    vectors = _rescale_vectors(tile["vector"])
    unit_vectors = _project_onto_axes(vectors, axes)
    norms = np.linalg.norm(vectors, axis=1)
    nodes, copies, is_probe, in_home_cell = (
        tile[name].to_numpy() for name in ("node", "copies", "is_guest", "at_home")
    )
    all_probes = np.flatnonzero(is_probe)
    all_candidates = np.flatnonzero(~is_probe)
    suffix_norms = _compute_suffix_norms(unit_vectors)
    degrees = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    for start in range(0, len(all_probes), _PROBE_BATCH_SIZE):
        probes, candidates = _prune_candidates(
            unit_vectors,
            suffix_norms,
            all_probes[start : start + _PROBE_BATCH_SIZE],
            all_candidates,
            threshold,
        )
        # Compute the final similarity on the unrotated vectors, so the result doesn't depend on the axes.
        is_match = (
            vectors[probes]
            @ vectors[candidates].T
            / np.outer(norms[probes], norms[candidates])
            >= threshold
        )
        is_match &= ~in_home_cell[probes, None] | (
            nodes[probes, None] < nodes[candidates]
        )
        degrees[probes] += is_match @ copies[candidates]
        degrees[candidates] += copies[probes] @ is_match
        for row in np.flatnonzero(is_match.any(axis=1)):
            matches = candidates[is_match[row]]
            union_roots(
                roots,
                np.append(matches[roots[matches] != roots[probes[row]]], probes[row]),
            )
    return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
        degrees > 0
    )


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster rows with the same `label` whose `embedding`s have a float64 cosine similarity of at least `threshold`.

    Adds `n_links` (the number of other rows matched directly), `component_id` (the minimum `vec_id` in the connected
    component) and `kept` (whether that id is the row's own).

    Every row is returned. A row matches nothing if its label is null or its vector is null, empty, zero or contains
    a null or non-finite value. Vectors of different dimensions never match. Rows are not deduplicated by id, so
    duplicate rows match each other. `component_id` is null only if every id in the component is null. Other columns
    pass through, except that the added columns overwrite any with the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    df = pack_row(
        embeddings,
        vec_id=F.col("vec_id"),
        label=F.col("label"),
        vector=F.when(is_valid, F.col("embedding")),
    )
    distinct_vectors = df.dropna(subset="vector").groupBy("label", "vector")
    distinct_vectors = distinct_vectors.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize_and_free_shuffles(
        distinct_vectors.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )

    axes = _compute_principal_axes(nodes)
    cell_assignments = lookup_join(
        materialize_and_free_shuffles(_assign_cells(nodes, axes, threshold, tile_rows)),
        nodes.drop("least_id"),
        "node",
    )
    tiles = group_by_tile(
        assign_tiles(cell_assignments, _CELL_KEYS, F.lit(1 / tile_rows)), _CELL_KEYS
    )
    tile_results = materialize_and_free_shuffles(
        tiles.applyInArrow(
            lambda tile: _compare_tile(tile, axes, threshold),
            "node long, links long, root long",
        )
    )

    components = assign_component_ids(
        nodes.select("node", "least_id"),
        tile_results.select("node", "root").toDF("a", "b"),
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    results = nodes.join(components.select("node", "component_id"), "node").join(
        degrees, "node", "left"
    )
    df = lookup_join(df, results, ["label", "vector"], "left").withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0))
            + F.coalesce("copies", F.lit(1))
            - 1,
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    df = df.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    return unpack_row(df, "n_links", "component_id", "kept")
