"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. That is fine when group size is bounded by time, such
as the days of one trip. For unbounded groups, such as the calls at one stop, use `with_running_aggregates`: it
uses a plain window only after checking that no group is too large.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join, get_shuffle_partitions
from railtempo.storage.scratch import materialize, materialize_with_metric

MAX_GROUP_ROWS_SETTING = "spark.railtempo.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ordered rows that can be computed per block and then merged."""

    value: Column
    over_frame: Callable[[Column, WindowSpec], Column]
    of_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value."""
    return RunningAggregate(
        value,
        over_frame=lambda column, frame: F.last(column, ignorenulls=True).over(frame),
        of_block=lambda column, order: F.max_by(
            column, F.when(column.isNotNull(), order)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(
        value,
        over_frame=lambda column, frame: F.coalesce(
            F.sum(column).over(frame), F.lit(0)
        ),
        of_block=lambda column, _: F.sum(column),
        combine=lambda earlier, later: F.coalesce(earlier, F.lit(0)) + later,
    )


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding values."""
    return RunningAggregate(
        value,
        over_frame=lambda column, frame: F.max(column).over(frame),
        of_block=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def running_min(value: Column) -> RunningAggregate:
    """Build an aggregate for the minimum of the preceding values."""
    return RunningAggregate(
        value,
        over_frame=lambda column, frame: F.min(column).over(frame),
        of_block=lambda column, _: F.min(column),
        combine=F.least,
    )


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def has_large_group(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> bool:
    """Return whether any group exceeds the per-task row limit. If given, `weight_col` is summed as the row count."""
    group_sizes = df.groupBy(*keys).agg(F.sum(weight_col or F.lit(1)).alias("_size"))
    return (group_sizes.agg(F.max("_size")).first()[0] or 0) > get_max_group_rows(
        df.sparkSession
    )


def materialize_and_check_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and its `has_large_group` result. Small tables skip the group check."""
    df, row_count = materialize_with_metric(df, F.count("*"))
    return df, row_count > get_max_group_rows(df.sparkSession) and has_large_group(
        df, keys
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    split: bool | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows in ascending `order_by` order.

    Tied rows are ordered nondeterministically and are never split across blocks, so `order_by` should be unique
    within a group. `split` is the result of `has_large_group`, for callers that can compute it from a cheaper
    table. If it is omitted, `df` is materialized and checked for skew here.
    """
    if split is None:
        df, split = materialize_and_check_skew(df, keys)
    if split:
        return _aggregate_in_blocks(df, keys, order_by, aggregates)
    window = _preceding_window(keys, order_by)
    return df.withColumns(
        {name: agg.over_frame(agg.value, window) for name, agg in aggregates.items()}
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Range-partition rows into even blocks, aggregate within each, and merge in the totals of earlier blocks."""
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to ensure that both reads below see the same blocks.
    blocks = materialize(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))
    block_keys = [*keys, _BLOCK]
    carry_cols = {name: f"_carried_{name}" for name in aggregates}

    block_totals = blocks.groupBy(*block_keys).agg(
        *(
            agg.of_block(agg.value, F.struct(*order_by)).alias(carry_cols[name])
            for name, agg in aggregates.items()
        )
    )
    preceding_blocks_window = _preceding_window(keys, [_BLOCK])
    carry_df = block_totals.select(
        *block_keys,
        F.count("*").over(preceding_blocks_window).alias("_earlier"),
        *(
            agg.over_frame(F.col(carry_cols[name]), preceding_blocks_window).alias(
                carry_cols[name]
            )
            for name, agg in aggregates.items()
        ),
    )
    # Safe to broadcast: at most one group spans each block boundary, so there are fewer rows than blocks.
    carry_df = F.broadcast(carry_df.filter(F.col("_earlier") > 0).drop("_earlier"))

    block_window = _preceding_window(block_keys, order_by)
    aggregated_df = lookup_join(
        blocks, carry_df, block_keys, "left", null_safe=True
    ).withColumns(
        {
            name: agg.combine(
                F.col(carry_cols[name]), agg.over_frame(agg.value, block_window)
            )
            for name, agg in aggregates.items()
        }
    )
    return aggregated_df.drop(_BLOCK, *carry_cols.values())
