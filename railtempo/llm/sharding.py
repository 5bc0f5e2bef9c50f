"""Sharding by balanced label propagation (based on Ugander and Backstrom, 2013), using only Spark joins and windows.

Linked documents start evenly distributed. In each pass, documents with more neighbours in another shard propose a
move, and quotas accept the moves that keep every shard within capacity. Unlinked documents are then assigned to
balance the shard sizes. The algorithm uses only IDs and sizes, never the text.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtempo.llm.tables import pack_row, materialize_and_free_shuffles, unpack_row
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_sum
from railtempo.storage.scratch import materialize_with_metric

# Moves between two shards are grouped into this many batches, which bounds the rows sorted when applying quotas.
_NUM_MOVE_BATCHES = 64
# Size tier boundaries for unlinked documents, as fractions of a shard. Small documents go last to even out the load.
_TIER_SHARES = (1 / 16, 1 / 64)


def text_bytes(text: Column | str = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus 8 bytes for its ID."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def build_group_edges(documents: DataFrame, group_key: Column) -> DataFrame:
    """Build edges `(a, b)` from each document to the minimum `doc_id` in its group. Null groups yield no edges."""
    members = documents.select(
        F.col("doc_id").alias("a"), group_key.alias("group")
    ).dropna()
    representatives = (
        members.groupBy("group")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return (
        lookup_join(members, representatives, "group").filter("a != b").select("a", "b")
    )


def _collect_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _fill_shards(nodes: DataFrame, total_size: int, loads: list[int]) -> DataFrame:
    """Assign nodes totalling `total_size` to the least-loaded shards by water-filling on their running sum `before`."""
    target_load = min(
        (total_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    end_offsets = list(accumulate(max(target_load - load, 0.0) for load in loads))
    shard_index = F.size(
        F.filter(
            F.lit(end_offsets), lambda end: end <= F.col("before") + F.col("size") / 2
        )
    )
    return nodes.select(
        "node", "size", F.least(shard_index, F.lit(len(loads) - 1)).alias("shard")
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Return the nodes whose move to shard `target` would reduce the edge cut, with the reduction as `gain`."""
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        lookup_join(edges, neighbour_shards, "neighbour")
        .groupBy("node", "target")
        .count()
        .join(assignments, "node")
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.struct(
        "count", F.xxhash64("node", "target", F.lit(iteration)).alias("luck"), "target"
    )
    best_candidates = neighbour_counts.groupBy("node", "size", "shard").agg(
        F.max(F.when(~is_current_shard, candidate)).alias("best"),
        F.sum(F.when(is_current_shard, F.col("count")).otherwise(0)).alias("home"),
    )
    gain = F.col("best.count") - F.col("home")
    return best_candidates.filter(gain > 0).select(
        "node", "size", "shard", "best.target", gain.alias("gain"), "best.luck"
    )


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep proposals that outrank all neighbouring ones. Adjacent nodes never move together, so gains stay valid."""
    priority = F.struct("gain", "luck")
    neighbour_priorities = lookup_join(
        edges,
        proposals.select(F.col("node").alias("neighbour"), priority.alias("rival")),
        "neighbour",
    )
    candidates = proposals.join(
        neighbour_priorities.groupBy("node").agg(F.max("rival").alias("rival")),
        "node",
        "left",
    )
    moves = candidates.filter(F.col("rival").isNull() | (priority > F.col("rival")))
    return moves.select(
        "node",
        "size",
        "shard",
        "target",
        "gain",
        F.pmod("luck", F.lit(_NUM_MOVE_BATCHES)).alias("lot"),
    )


def _select_feasible_moves(moves: DataFrame, free_capacity: list[float]) -> DataFrame:
    """Return the move batches (`lot`) that fit within each shard's free capacity.

    Batches moving in opposite directions between two shards are paired by rank, so a pair needs capacity only for
    its net size. Each shard allocates capacity to the pairs and unpaired batches with the highest gain per byte.
    """
    batches = moves.groupBy("shard", "target", "lot").agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    batches = batches.withColumns(
        {"low": F.least("shard", "target"), "high": F.greatest("shard", "target")}
    )
    direction_window = Window.partitionBy("shard", "target").orderBy(
        F.col("size") / F.col("gain"), "lot"
    )
    pair_window = Window.partitionBy("low", "high", "rank")
    net_flow_to_high = F.sum(
        F.when(F.col("target") > F.col("shard"), F.col("size")).otherwise(
            -F.col("size")
        )
    ).over(pair_window)
    paired_batches = batches.withColumn(
        "rank", F.row_number().over(direction_window)
    ).withColumns(
        {
            "receiver": F.when(net_flow_to_high > 0, F.col("high")).otherwise(
                F.col("low")
            ),
            "need": F.abs(net_flow_to_high) / F.count("*").over(pair_window),
            "price": F.abs(net_flow_to_high) / F.sum("gain").over(pair_window),
        }
    )
    used_capacity = F.sum("need").over(
        Window.partitionBy("receiver").orderBy("price", "low", "high", "rank")
    )
    feasible_batches = paired_batches.withColumn("used", used_capacity).filter(
        F.col("used") <= F.lit(free_capacity)[F.col("receiver")]
    )
    return feasible_batches.select("shard", "target", "lot")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    passes: int,
) -> DataFrame:
    """Refine shard assignments for up to `passes` iterations, stopping early if no move is proposed or accepted."""
    for iteration in range(passes):
        proposals, num_proposals = materialize_with_metric(
            _propose_moves(assignments, edges, iteration), F.count("*")
        )
        if not num_proposals:
            break
        moves = materialize_and_free_shuffles(_resolve_move_conflicts(proposals, edges))
        feasible_batches = _select_feasible_moves(
            moves,
            [
                max(capacity - load, 0.0)
                for load in _collect_shard_loads(assignments, num_shards)
            ],
        )
        moves = lookup_join(moves, feasible_batches, feasible_batches.columns).select(
            "node", "target"
        )
        updated_df = assignments.join(moves, "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        updated_df, num_moved = materialize_with_metric(updated_df, F.count("target"))
        if not num_moved:
            break
        assignments = updated_df.drop("target")
    return assignments


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column | None = None,
    slack: float = 0.01,
    passes: int = 10,
) -> DataFrame:
    """Add each document's `size` (default `text_bytes`) and a `shard` chosen so that few `links` (a, b) cross shards.

    No move takes a shard more than `slack` above the mean size, and no pass increases the edge cut. Beyond that
    slack, a shard exceeds the mean by at most one document, so a group too large for one shard is split.

    All rows are returned. Rows with the same `doc_id`, including null, go to the same shard. A null size is treated
    as 0. Links are undirected and deduplicated; self-loops and links to unknown IDs are ignored. Ties are broken by
    ID hashes, so the result is deterministic. Other columns pass through, but existing `size` and `shard` columns
    are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(text_bytes() if size is None else size, F.lit(0)).cast("long")
    packed_df = pack_row(documents, node=F.col("doc_id"), size=size)
    both_directions = F.array(
        *(
            F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
            for src, dst in ("ab", "ba")
        )
    )
    edges = materialize_and_free_shuffles(
        links.filter("a != b").select(F.inline(both_directions)).distinct()
    )

    nodes = packed_df.groupBy("node").agg(F.sum("size").alias("size"))
    nodes = nodes.join(
        edges.select("node", F.lit(True).alias("linked")).distinct(), "node", "left"
    )
    nodes, total_size = materialize_with_metric(
        nodes.withColumn("place", F.xxhash64("node")), F.sum("size")
    )
    mean_load = (total_size or 0) / num_shards
    tier_limits = F.lit([share * mean_load for share in _TIER_SHARES])
    tier = F.when(F.col("linked"), 0).otherwise(
        1 + F.size(F.filter(tier_limits, lambda limit: F.col("size") <= limit))
    )
    running_aggs = {"before": running_sum(F.col("size"))}
    nodes = materialize_and_free_shuffles(
        with_running_aggregates(
            nodes.withColumn("tier", tier),
            ["tier"],
            ["place", "node"],
            running_aggs,
            split=True,
        )
    )
    tier_sizes = dict(nodes.groupBy("tier").sum("size").collect())

    initial_assignments = materialize_and_free_shuffles(
        _fill_shards(nodes.filter("tier = 0"), tier_sizes.pop(0, 0), [0] * num_shards)
    )
    assignments = _propagate_labels(
        initial_assignments, edges, num_shards, (1 + slack) * mean_load, passes
    )
    for tier_id, tier_size in sorted(tier_sizes.items()):
        assignments = assignments.union(
            _fill_shards(
                nodes.filter(F.col("tier") == tier_id),
                tier_size,
                _collect_shard_loads(assignments, num_shards),
            )
        )
    return unpack_row(
        lookup_join(packed_df, assignments.drop("size"), "node", null_safe=True),
        "size",
        "shard",
    )


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add `slot`, a zero-based row number within each `shard` ordered by `doc_id`, including duplicate rows."""
    packed_df = materialize_and_free_shuffles(
        pack_row(sharded_df, shard=F.col("shard"), doc_id=F.col("doc_id"))
    )
    return unpack_row(
        with_running_aggregates(
            packed_df,
            ["shard"],
            ["doc_id"],
            {"slot": running_sum(F.lit(1))},
            split=True,
        ),
        "slot",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each partition's rows in slot order."""
    sharded_df.orderBy("shard", "doc_id").write.partitionBy("shard").parquet(output_dir)
