"""Delays by route, corridor and agency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.aggregates import share
from railtempo.functions.clock import MINUTE
from railtempo.operators.joins import lookup_join
from railtempo.plans.models import build_route_dimension
from railtempo.plans.observed import (
    fact_totals,
    final_runs,
    is_late,
    mean_from_totals,
    read_last_arrivals,
)
from railtempo.plans.planned import attribute_by_key, with_route
from railtempo.sources.feed import STOP_SKIPPED, TRIP_CANCELLED
from railtempo.sources.tables import read_tables

MIN_BASELINE_DAYS = 10
MIN_SPREAD_SECONDS = MINUTE
ANOMALY_THRESHOLD = 5


def daily_punctuality(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the share of runs ending within five minutes of schedule, per day and route. Each run counts once."""
    is_on_time = ~is_late("final_delay")
    return (
        with_route(final_runs(trip_updates), trips)
        .groupBy("run_date", "route_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_on_time).alias("on_time_runs"),
            share(is_on_time).alias("punctuality"),
            F.avg("final_delay").alias("mean_final_delay"),
            F.max("final_delay").alias("max_final_delay"),
        )
    )


def find_anomalous_days(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Find days when a route's mean final delay was far above its median, scored in median absolute deviations."""
    route_window = Window.partitionBy("route_id")
    deviation = F.col("day_mean") - F.col("usual_delay")
    return (
        daily_punctuality(trip_updates, trips)
        .select("route_id", "run_date", F.col("mean_final_delay").alias("day_mean"))
        .withColumns(
            {
                "days": F.count("*").over(route_window),
                "usual_delay": F.median("day_mean").over(route_window),
            }
        )
        .filter(F.col("days") >= MIN_BASELINE_DAYS)
        .withColumn(
            "score",
            deviation
            / F.greatest(
                F.median(F.abs(deviation)).over(route_window), F.lit(MIN_SPREAD_SECONDS)
            ),
        )
        .filter(F.col("score") > ANOMALY_THRESHOLD)
        .drop("days")
    )


def weekly_trend(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each route's daily mean delay, with rolling means for the trailing and previous seven-day windows."""
    daily_totals = (
        fact_totals(
            trip_updates, trips.filter(F.col("route_id").isNotNull()), by=["run_date"]
        )
        .groupBy("route_id", "run_date")
        .agg(F.sum("updates").alias("updates"), F.sum("delay_sum").alias("delay_sum"))
    )

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("route_id")
            .orderBy(F.unix_date("run_date"))
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("delay_sum").over(window) / F.sum("updates").over(window)

    return daily_totals.select(
        "route_id",
        "run_date",
        "updates",
        (F.col("delay_sum") / F.col("updates")).alias("day_mean"),
        rolling_mean(-6, 0).alias("week_mean"),
        rolling_mean(-13, -7).alias("previous_week_mean"),
    )


def roll_up_delays(
    trip_updates: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Roll up fact table totals at the network, agency, route and direction levels.

    `mean_delay` treats an unset arrival as zero delay, matching the dashboard. `mean_timed_delay` excludes it.
    """
    totals = fact_totals(trip_updates, trips, trip_columns=["route_id", "direction_id"])
    level = (
        F.when(F.grouping("agency_id") == 1, "total")
        .when(F.grouping("route_id") == 1, "agency")
        .when(F.grouping("direction_id") == 1, "route")
        .otherwise("direction")
    )
    rollup = (
        lookup_join(
            totals,
            attribute_by_key(routes, "route_id", "agency_id"),
            "route_id",
            "left",
        )
        .rollup("agency_id", "route_id", "direction_id")
        .agg(
            F.sum("updates").alias("updates"),
            F.count_distinct("trip_id").alias("trip_count"),
            mean_from_totals().alias("mean_delay"),
            mean_from_totals("timed_delay_sum", "timed_updates").alias(
                "mean_timed_delay"
            ),
            level.alias("level"),
        )
    )
    return rollup.select("level", *rollup.columns[:-1])


def corridor_delays(
    trip_updates: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the mean delay across all routes between the same two terminal stations, regardless of direction."""
    route_totals = (
        fact_totals(trip_updates, trips)
        .groupBy("route_id")
        .agg(F.sum("updates").alias("updates"), F.sum("delay_sum").alias("delay_sum"))
    )
    terminals = F.col("terminal_station_1"), F.col("terminal_station_2")
    return (
        lookup_join(
            build_route_dimension(routes).filter(
                (terminals[0] != "") & (terminals[1] != "")
            ),
            route_totals,
            "route_id",
        )
        .groupBy(
            F.least(*terminals).alias("station_a"),
            F.greatest(*terminals).alias("station_b"),
        )
        .agg(
            F.count_distinct("route_id").alias("route_count"),
            F.sum("updates").alias("updates"),
            mean_from_totals().alias("mean_delay"),
        )
    )


def count_cancellations(feed_entities: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the runs per route that were cancelled, reinstated or skipping a stop as of their latest snapshot."""
    start_date = F.coalesce(
        "trip_update.trip.start_date", F.date_format("run_date", "yyyyMMdd")
    )
    is_cancellation_update = (
        F.col("trip_update.trip.schedule_relationship") == TRIP_CANCELLED
    )
    has_skipped_stop = F.array_contains(
        "trip_update.stop_time_update.schedule_relationship", STOP_SKIPPED
    )
    runs = (
        feed_entities.filter(F.col("trip_update").isNotNull())
        .groupBy(F.col("id").alias("trip_id"), start_date)
        .agg(
            F.max("feed_ts").alias("last_seen"),
            F.max(F.when(is_cancellation_update, F.col("feed_ts"))).alias(
                "last_cancelled"
            ),
            F.max(F.when(has_skipped_stop, F.col("feed_ts"))).alias("last_skipping"),
        )
    )
    is_cancelled = F.col("last_cancelled").eqNullSafe(F.col("last_seen"))
    return (
        with_route(runs, trips, "left")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_cancelled).alias("cancelled"),
            F.count_if(F.col("last_cancelled") < F.col("last_seen")).alias(
                "reinstated"
            ),
            F.count_if(
                ~is_cancelled & (F.col("last_skipping") == F.col("last_seen"))
            ).alias("shortened"),
            share(is_cancelled).alias("cancel_rate"),
        )
    )


def route_daily_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily punctuality per route."""
    return daily_punctuality(*read_last_arrivals(spark, data_dir, "trips"))


def route_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which a route's delay was far above its baseline."""
    return find_anomalous_days(*read_last_arrivals(spark, data_dir, "trips"))


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each route's daily mean delay and seven-day rolling means."""
    return weekly_trend(*read_tables(spark, data_dir, "trip_updates", "trips"))


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay totals at the network, agency, route and direction levels."""
    return roll_up_delays(
        *read_tables(spark, data_dir, "trip_updates", "trips", "routes")
    )


def terminal_pair_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean delay per corridor (pair of terminal stations)."""
    return corridor_delays(
        *read_tables(spark, data_dir, "trip_updates", "trips", "routes")
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations and skipped stops per route, which mean delay metrics do not capture."""
    return count_cancellations(*read_tables(spark, data_dir, "feed_entities", "trips"))
