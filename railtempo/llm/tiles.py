"""Tiled comparison of two row sets, and clustering of linked rows, without materializing all pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from railtempo.operators.components import connected_components
from railtempo.operators.joins import lookup_join, get_shuffle_partitions
from railtempo.storage.scratch import materialize


def assign_tiles(df: DataFrame, keys: Sequence[str], row_weight: Column) -> DataFrame:
    """Replicate rows across bounded-size tiles so that each guest/host pair within a key shares exactly one `tile`.

    `df` must have the columns `node` and `is_guest`, which splits the rows into two sides: guests and hosts.
    `row_weight` is the fraction of a tile's per-side capacity that a row uses. Keys with an empty side are dropped.
    """
    is_guest = F.col("is_guest")
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(is_guest, row_weight))).alias("guests"),
        F.ceil(F.sum(F.when(~is_guest, row_weight))).alias("hosts"),
    )
    guest_buckets = F.col("guests")
    host_buckets = F.col("hosts")
    bucket = F.pmod(
        F.xxhash64("node"), F.when(is_guest, guest_buckets).otherwise(host_buckets)
    )
    other_bucket = F.explode(
        F.sequence(
            F.lit(0), F.when(is_guest, host_buckets).otherwise(guest_buckets) - 1
        )
    )
    tile = F.when(is_guest, bucket * host_buckets + F.col("facing")).otherwise(
        F.col("facing") * host_buckets + bucket
    )
    return (
        lookup_join(df, bucket_counts.dropna(), keys)
        .withColumn("facing", other_bucket)
        .select(*df.columns, tile.alias("tile"))
    )


def group_by_tile(tiled_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by tile with a fixed partition count, since the optimizer underestimates a tile's cost from its size."""
    return tiled_df.repartition(
        get_shuffle_partitions(tiled_df.sparkSession), *keys, "tile"
    ).groupBy(*keys, "tile")


def union_roots(roots: np.ndarray, indices: np.ndarray) -> None:
    """Merge the disjoint sets containing `indices` in place, using the smallest of their roots as the new root."""
    distinct_roots = np.unique(roots[indices])
    if len(distinct_roots) > 1:
        roots[np.isin(roots, distinct_roots)] = distinct_roots[0]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` in `edges` (a, b) and `component_id`, the component's minimum `least_id`."""
    labeled = nodes.join(connected_components(edges), "node", "left")
    labeled = materialize(
        labeled.withColumn("component", F.coalesce("component", "node"))
    )
    return lookup_join(
        labeled,
        labeled.groupBy("component").agg(F.min("least_id").alias("component_id")),
        "component",
    )
