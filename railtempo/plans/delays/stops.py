"""Delays by station, platform and segment between stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR, slot
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_last
from railtempo.operators.ranks import exact_percentiles
from railtempo.operators.sessions import with_session_start
from railtempo.plans.observed import (
    RUN_KEY,
    final_calls,
    late_calls,
    read_last_arrivals,
)
from railtempo.plans.planned import attribute_by_key
from railtempo.sources.tables import read_table
from railtempo.storage.scratch import materialize

PERCENTS = (50, 90, 99)
EPISODE_GAP_SECONDS = HOUR
MIN_EPISODE_TRIPS = 2


def station_percentiles(trip_updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per station, across all of its platforms."""
    stop_to_station = stops.groupBy("stop_id").agg(
        F.coalesce(F.min("parent_station"), "stop_id").alias("station_id")
    )
    histogram = (
        lookup_join(final_calls(trip_updates), stop_to_station, "stop_id")
        .groupBy("station_id", "arrival_delay")
        .agg(F.count("*").alias("calls"))
    )
    percentiles = exact_percentiles(
        histogram, ["station_id"], "arrival_delay", "calls", PERCENTS
    )
    station_names = attribute_by_key(stops, "stop_id", "stop_name").toDF(
        "station_id", "station_name"
    )
    return percentiles.join(station_names, "station_id", "left").select(
        "station_id", "station_name", *percentiles.columns[1:]
    )


def delay_changes_between_stops(trip_updates: DataFrame) -> DataFrame:
    """Compute the delay gained or recovered between consecutive stops, using each run's latest snapshot."""
    latest_snapshots = trip_updates.groupBy(*RUN_KEY).agg(
        F.max("recuperation_date").alias("recuperation_date")
    )
    latest_updates = (
        lookup_join(
            trip_updates, latest_snapshots, [*RUN_KEY, "recuperation_date"], "left_semi"
        )
        .withColumn("time", F.coalesce("arrival_time", "departure_time"))
        .filter(F.col("time").isNotNull())
        .distinct()
    )
    order_columns = [
        "time",
        "stop_id",
        "departure_time",
        "departure_delay",
        "arrival_time",
        "arrival_delay",
    ]
    running_aggs = {
        "before": running_last(F.struct("stop_id", "departure_time", "departure_delay"))
    }
    delay_gain = F.col("arrival_delay") - F.col("before.departure_delay")
    return (
        with_running_aggregates(latest_updates, RUN_KEY, order_columns, running_aggs)
        .filter(
            F.col("before.departure_time").isNotNull()
            & F.col("arrival_time").isNotNull()
        )
        .filter(F.col("before.stop_id") != F.col("stop_id"))
        .groupBy(
            F.col("before.stop_id").alias("from_stop"),
            F.col("stop_id").alias("to_stop"),
        )
        .agg(
            F.count("*").alias("passages"),
            F.sum(delay_gain).alias("total_gain"),
            F.avg(delay_gain).alias("mean_gain"),
            F.max(delay_gain).alias("max_gain"),
        )
    )


def disruption_episodes(
    trip_updates: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize late arrivals per stop, splitting on gaps over `gap_seconds`, and keep episodes with multiple trips."""
    late_arrivals = materialize(
        late_calls(trip_updates).withColumn("slot", slot("arrival_time", gap_seconds))
    )
    time_bounds = F.min("arrival_time").alias("started_at"), F.max(
        "arrival_time"
    ).alias("ended_at")
    slot_sessions = with_session_start(
        late_arrivals.groupBy("stop_id", "slot").agg(*time_bounds),
        ["stop_id"],
        "started_at",
        "ended_at",
        gap_seconds,
    )
    return (
        lookup_join(
            late_arrivals,
            slot_sessions.select("stop_id", "slot", "session_start"),
            ["stop_id", "slot"],
        )
        .groupBy("stop_id", F.col("session_start").alias("started_at"))
        .agg(
            F.max("arrival_time").alias("ended_at"),
            F.count("*").alias("calls"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.max("arrival_delay").alias("max_delay"),
        )
        .filter(F.col("trip_count") >= MIN_EPISODE_TRIPS)
    )


def station_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and tail percentiles of arrival delay per station."""
    return station_percentiles(*read_last_arrivals(spark, data_dir, "stops"))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay gained or recovered on each segment."""
    return delay_changes_between_stops(read_table(spark, data_dir, "trip_updates"))


def stop_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disruption episodes per platform."""
    return disruption_episodes(*read_last_arrivals(spark, data_dir))
