"""Delays by individual trip and run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.aggregates import share
from railtempo.functions.clock import (
    MINUTE,
    from_epoch,
    local_time,
    microsecond_interval,
    seconds_interval,
    slot,
    interval_to_seconds,
)
from railtempo.operators.joins import lookup_join, get_shuffle_partitions
from railtempo.plans.models import latest_arrivals
from railtempo.plans.observed import (
    CALL_KEY,
    RUN_KEY,
    filter_arrivals,
    final_calls,
    final_runs,
    has_feed_time,
    is_late,
    read_last_arrivals,
)
from railtempo.plans.planned import attribute_by_key, with_route
from railtempo.sources.tables import read_table, read_tables

WORST_RUNS = 10
MIN_STREAK_RUNS = 3
QUARTER_HOUR = 15 * MINUTE
LAST_HORIZON_MINUTES = 180

_QUARTERS_PER_CHUNK = 4096


def trip_latest_arrivals(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each known trip's latest arrival time, with the count and mean delay of the fact rows at that time."""
    join_keys = ["trip_id", "arrival_time"]
    latest_arrival_stats = (
        lookup_join(
            trip_updates,
            latest_arrivals(trip_updates),
            join_keys,
            "left_semi",
            null_safe=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.count("arrival_time").alias("updates"),
            F.avg("arrival_delay").alias("mean_delay"),
        )
    )
    return latest_arrival_stats.join(
        trips.groupBy("trip_id").count(), "trip_id"
    ).select(
        "trip_id",
        F.col("arrival_time").alias("latest_arrival"),
        (F.col("updates") * F.col("count")).alias("tied_rows"),
        F.when(F.col("updates") > 0, F.col("mean_delay")).alias("mean_delay"),
    )


def worst_runs(
    trip_updates: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    top_n: int = WORST_RUNS,
) -> DataFrame:
    """Return the `top_n` most delayed runs per day. Each task emits only its local top N, avoiding a full sort."""
    rank_window = Window.partitionBy("run_date").orderBy(
        F.desc("final_delay"), "trip_id"
    )
    ranked_runs = final_runs(trip_updates).withColumn(
        "position", F.row_number().over(rank_window)
    )
    top_runs = with_route(ranked_runs.filter(F.col("position") <= top_n), trips, "left")
    return lookup_join(
        top_runs,
        attribute_by_key(routes, "route_id", "route_long_name"),
        "route_id",
        "left",
    ).select(
        "run_date", "position", "trip_id", "final_delay", "route_id", "route_long_name"
    )


def find_late_streaks(
    trip_updates: DataFrame, min_runs: int = MIN_STREAK_RUNS
) -> DataFrame:
    """Find streaks in which at least `min_runs` consecutive reported runs of a trip ended late."""
    trip_window = Window.partitionBy("trip_id").orderBy("run_date")
    ended_late = is_late("final_delay")
    return (
        final_runs(trip_updates)
        .withColumns(
            {
                "punctual_so_far": F.count_if(~ended_late).over(trip_window),
                "is_last": F.lead("run_date").over(trip_window).isNull(),
            }
        )
        .filter(ended_late)
        .groupBy("trip_id", "punctual_so_far")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").alias("runs"),
            F.sum("final_delay").alias("total_delay"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("runs") >= min_runs)
        .drop("punctual_so_far")
    )


def delays_by_hour(trip_updates: DataFrame) -> DataFrame:
    """Aggregate arrival delays by the local weekday (Monday = 1) and hour of the scheduled arrival."""
    scheduled_arrival = local_time(
        F.col("arrival_time") - seconds_interval("arrival_delay")
    )
    return (
        final_calls(trip_updates)
        .groupBy(
            (F.weekday(scheduled_arrival) + 1).alias("weekday"),
            F.hour(scheduled_arrival).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.avg("arrival_delay").alias("mean_delay"),
            share(is_late()).alias("late_share"),
        )
    )


def network_load(trip_updates: DataFrame) -> DataFrame:
    """Count active runs every 15 minutes, and those with any late arrival, using each run's latest snapshot."""
    time_columns = "arrival_time", "departure_time"
    snapshots = trip_updates.groupBy(*RUN_KEY, "recuperation_date").agg(
        F.min(F.least(*time_columns)).alias("begins"),
        F.max(F.greatest(*time_columns)).alias("ends"),
        F.bool_or(is_late()).alias("delayed"),
    )
    latest_snapshot = F.max(
        F.struct("recuperation_date", "begins", "ends", "delayed")
    ).alias("last")
    # Pre-aggregate runs that span the same quarter hours before exploding the spans.
    spans = (
        snapshots.groupBy(*RUN_KEY)
        .agg(latest_snapshot)
        .groupBy(
            (
                slot(F.col("last.begins") - microsecond_interval(), QUARTER_HOUR) + 1
            ).alias("first"),
            slot(F.col("last.ends") - microsecond_interval(), QUARTER_HOUR).alias(
                "final"
            ),
        )
        .agg(
            F.count("*").alias("runs"), F.count_if("last.delayed").alias("delayed_runs")
        )
        .filter(F.col("first") <= F.col("final"))
    )
    # One outlier timestamp can produce a span of centuries, so chunk the spans and repartition to avoid skew.
    chunks = spans.withColumn(
        "first", F.explode(F.sequence("first", "final", F.lit(_QUARTERS_PER_CHUNK)))
    )
    chunk_end = F.least("final", F.col("first") + _QUARTERS_PER_CHUNK - 1)
    return (
        chunks.repartition(
            get_shuffle_partitions(trip_updates.sparkSession), "first", "final"
        )
        .withColumn("quarter", F.explode(F.sequence("first", chunk_end)))
        .groupBy(from_epoch(F.col("quarter") * QUARTER_HOUR).alias("instant"))
        .agg(F.sum("runs").alias("runs"), F.sum("delayed_runs").alias("delayed_runs"))
    )


def forecast_errors(trip_updates: DataFrame) -> DataFrame:
    """Compute the error between predicted and final delays, by forecast horizon in 15-minute buckets."""
    updates = filter_arrivals(trip_updates).filter(has_feed_time())
    is_forecast = F.col("arrival_time") > F.col("recuperation_date")
    actuals = (
        final_calls(updates)
        .filter(~is_forecast)
        .select(*CALL_KEY, F.col("arrival_delay").alias("outcome"))
    )
    forecasts = (
        updates.filter(is_forecast)
        .select(*CALL_KEY, "recuperation_date", "arrival_time", "arrival_delay")
        .distinct()
    )
    horizon_bucket = F.floor(
        interval_to_seconds(F.col("arrival_time") - F.col("recuperation_date"))
        / QUARTER_HOUR
    )
    horizon_minutes = F.least(
        horizon_bucket * (QUARTER_HOUR // MINUTE), F.lit(LAST_HORIZON_MINUTES)
    ).cast("int")
    error = F.col("arrival_delay") - F.col("outcome")
    return (
        lookup_join(forecasts, actuals, CALL_KEY)
        .groupBy(horizon_minutes.alias("horizon_minutes"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def latest_arrival_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trip-level breakdown of the mean final delay per route."""
    return trip_latest_arrivals(*read_tables(spark, data_dir, "trip_updates", "trips"))


def worst_runs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most delayed runs per day, with their routes."""
    return worst_runs(*read_last_arrivals(spark, data_dir, "trips", "routes"))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that ended late on several consecutive runs."""
    return find_late_streaks(*read_last_arrivals(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays by weekday and hour."""
    return delays_by_hour(*read_last_arrivals(spark, data_dir))


def trains_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of active runs on the network at 15-minute intervals."""
    return network_load(read_table(spark, data_dir, "trip_updates"))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of the feed's delay predictions by forecast horizon."""
    return forecast_errors(read_table(spark, data_dir, "trip_updates"))
