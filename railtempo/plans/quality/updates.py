"""Completeness checks for the collected trip updates, and reconciliation with the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.aggregates import share
from railtempo.functions.clock import MINUTE, seconds_interval, interval_to_seconds
from railtempo.functions.text import loose_id
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_last
from railtempo.plans.observed import RUN_KEY, has_feed_time
from railtempo.plans.planned import running_days, with_route
from railtempo.sources.tables import read_table, read_tables

OUTAGE_SECONDS = 90 * MINUTE


def reconcile_fact(
    trip_updates: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Reconcile daily update and fact row counts: unmatched trips drop rows and duplicate trips add them."""
    route_ids = routes.select("route_id", F.lit(True).alias("routed")).distinct()
    trip_counts = (
        lookup_join(trips, route_ids, "route_id", "left")
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("routed").isNull()).alias("unrouted"),
        )
    )
    normalized_ids = trips.select(
        loose_id("trip_id").alias("loose_id"), F.lit(True).alias("similar")
    ).distinct()
    runs = lookup_join(
        trip_updates.groupBy(*RUN_KEY).agg(F.count("*").alias("updates")),
        trip_counts,
        "trip_id",
        "left",
    )
    runs = lookup_join(
        runs.withColumn("loose_id", loose_id("trip_id")),
        normalized_ids,
        "loose_id",
        "left",
    )

    update_count = F.col("updates")
    is_unmatched = F.col("copies").isNull()
    metrics = {
        "update_rows": update_count,
        "unmatched_rows": F.when(is_unmatched, update_count),
        "unmatched_trips": F.when(is_unmatched, 1),
        "near_miss_rows": F.when(is_unmatched & F.col("similar"), update_count),
        "fact_rows": update_count * F.col("copies"),
        "extra_rows": update_count * (F.col("copies") - 1),
        "unrouted_rows": update_count * F.col("unrouted"),
    }
    return runs.groupBy("run_date").agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
    )


def find_outages(
    trip_updates: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find long gaps between snapshots, counting the trips seen just before each and those missing just after."""
    snapshots = (
        trip_updates.filter(has_feed_time())
        .select(F.col("recuperation_date").alias("gap_end"))
        .distinct()
    )
    gaps = with_running_aggregates(
        snapshots, [], ["gap_end"], {"gap_start": running_last(F.col("gap_end"))}
    ).filter(
        F.col("gap_end") > F.col("gap_start") + seconds_interval(threshold_seconds)
    )
    gap_boundaries = gaps.withColumn(
        "recuperation_date", F.explode(F.array("gap_start", "gap_end"))
    )
    is_gap_start = F.col("recuperation_date") == F.col("gap_start")
    return (
        lookup_join(trip_updates, gap_boundaries, "recuperation_date")
        .groupBy("gap_start", "gap_end", "trip_id")
        .agg(
            F.bool_or(is_gap_start).alias("before"),
            F.bool_and(is_gap_start).alias("lost"),
        )
        .groupBy("gap_start", "gap_end")
        .agg(
            interval_to_seconds(F.col("gap_end") - F.col("gap_start")).alias(
                "gap_seconds"
            ),
            F.count_if("before").alias("trips_before"),
            F.count_if("lost").alias("trips_lost"),
        )
    )


def measure_coverage(
    trip_updates: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Compute the share of planned trips reported by the feed, per route and day of the collection period."""
    start_date, end_date = trip_updates.agg(
        F.min("run_date"), F.max("run_date")
    ).first()
    planned = running_days(
        trips,
        calendar_dates.filter(
            F.col("date").between(F.lit(start_date), F.lit(end_date))
        ),
    )
    reported = trip_updates.select(
        F.col("run_date").alias("service_date"), "trip_id", F.lit(True).alias("seen")
    )
    return (
        with_route(planned, trips, "left")
        .join(reported.distinct(), ["service_date", "trip_id"], "left")
        .groupBy("service_date", "route_id")
        .agg(
            F.count("*").alias("planned_trips"),
            F.count("seen").alias("reported_trips"),
            share(F.col("seen").isNotNull()).alias("coverage"),
        )
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily row count difference between the trip updates and the fact table."""
    return reconcile_fact(
        *read_tables(spark, data_dir, "trip_updates", "trips", "routes")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed outages in the collected history."""
    return find_outages(read_table(spark, data_dir, "trip_updates"))


def realtime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each route's planned service that its delay metrics cover."""
    return measure_coverage(
        *read_tables(spark, data_dir, "trip_updates", "trips", "calendar_dates")
    )
