"""Exact ranks and percentiles, computed from counts per distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    materialize_and_check_skew,
    running_sum,
)


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows with a greater value. Nulls rank last."""
    df, split = materialize_and_check_skew(df, [])
    if not split:
        return df.withColumn(
            rank_col, F.rank().over(Window.orderBy(F.desc(value_col))).cast("bigint")
        )
    histogram = (
        df.groupBy(value_col)
        .count()
        .withColumns({"_null": F.isnull(value_col), "_down": -F.col(value_col)})
    )
    aggregates = {"_ahead": running_sum(F.col("count"))}
    histogram = with_running_aggregates(
        histogram, [], ["_null", "_down"], aggregates, split
    )
    return lookup_join(
        df,
        histogram.select(value_col, (F.col("_ahead") + 1).alias(rank_col)),
        value_col,
        null_safe=True,
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each group's total count and its nearest-rank percentiles.

    `histogram` has one row per group and value. The percentile columns are named `p50`, `p90` and so on.
    """
    histogram, split = materialize_and_check_skew(histogram, keys)
    aggregates = {"_below": running_sum(F.col(count_col))}
    running_counts = with_running_aggregates(
        histogram, keys, [value_col], aggregates, split
    )
    totals = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    scaled_cumsum = (F.col("_below") + F.col(count_col)) * 100
    return (
        lookup_join(running_counts, totals, keys, null_safe=True)
        .groupBy(*keys)
        .agg(
            F.sum(count_col).alias(count_col),
            *(
                F.min(
                    F.when(scaled_cumsum >= F.col("_total") * p, F.col(value_col))
                ).alias(f"p{p}")
                for p in percentiles
            ),
        )
    )
