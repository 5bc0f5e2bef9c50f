"""Full-history delay statistics computed from small per-group aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.ranks import exact_percentiles
from railtempo.plans.observed import filter_arrivals, is_late
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.scratch import materialize_with_metric

PERCENTS = (50, 90, 99)
FREQUENT_PER_THOUSAND = 2


def route_quantiles(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the median and tail percentiles of arrival delay per route.

    Each trip has few distinct delay values, so they are pre-aggregated before the join. This shuffles far less
    data than feeding every fact row to a quantile sketch, and introduces no rank error.
    """
    delay_counts = (
        filter_arrivals(trip_updates).groupBy("trip_id", "arrival_delay").count()
    )
    trip_row_counts = trips.groupBy("trip_id", "route_id").agg(
        F.count("*").alias("copies")
    )
    histogram = (
        lookup_join(delay_counts, trip_row_counts, "trip_id")
        .groupBy("route_id", "arrival_delay")
        .agg(F.sum(F.col("count") * F.col("copies")).alias("updates"))
    )
    return exact_percentiles(
        histogram, ["route_id"], "arrival_delay", "updates", PERCENTS
    )


def frequent_late_stops(
    trip_updates: DataFrame, min_per_thousand: int = FREQUENT_PER_THOUSAND
) -> DataFrame:
    """Return the stops that account for at least `min_per_thousand` of every 1,000 late updates.

    Tasks pre-aggregate to one counter per stop, so exact counts cost no more than a sketch would.
    """
    late_counts = (
        filter_arrivals(trip_updates)
        .filter(is_late())
        .groupBy("stop_id")
        .agg(F.count("*").alias("late_updates"))
    )
    late_counts, total_late = materialize_with_metric(
        late_counts, F.coalesce(F.sum("late_updates"), F.lit(0))
    )
    frequent_stops = late_counts.filter(
        F.col("late_updates") * 1000 >= total_late * min_per_thousand
    )
    return frequent_stops.withColumn("total_late", F.lit(total_late).cast("bigint"))


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay quantiles per route, which are more robust to outliers than the mean."""
    return route_quantiles(*read_tables(spark, data_dir, "trip_updates", "trips"))


def approx_frequent_late_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stops with the largest share of late updates."""
    return frequent_late_stops(read_table(spark, data_dir, "trip_updates"))
