"""Profiles and stopping patterns of planned trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.geo import distance_m, position
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_last,
)
from railtempo.plans.planned import (
    attribute_by_key,
    distinct_calls,
    filter_complete_stop_times,
    time_span,
)
from railtempo.sources.tables import read_tables

PATTERN_SEPARATOR = ">"


def profile_trips(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each trip's call count, first and last stop, duration and total stop-to-stop distance."""
    positions = attribute_by_key(
        stops.withColumn("place", position("stop_lat", "stop_lon")), "stop_id", "place"
    )
    earliest, latest = time_span()
    calls = (
        filter_complete_stop_times(stop_times)
        .groupBy("trip_id", "stop_sequence", "stop_id")
        .agg(earliest.alias("earliest"), latest.alias("latest"))
    )
    legs = with_running_aggregates(
        lookup_join(calls, positions, "stop_id", "left"),
        ["trip_id"],
        ["stop_sequence", "stop_id"],
        {"last_place": running_last(F.col("place"))},
        split=has_large_group(stop_times, ["trip_id"]),
    )
    call = F.struct("stop_sequence", "stop_id")
    return legs.groupBy("trip_id").agg(
        F.count("*").alias("calls"),
        F.min(call)["stop_id"].alias("origin_stop"),
        F.max(call)["stop_id"].alias("destination_stop"),
        (F.max("latest") - F.min("earliest")).alias("duration_s"),
        F.coalesce(
            F.sum(distance_m(F.col("last_place"), F.col("place"))) / 1000, F.lit(0.0)
        ).alias("distance_km"),
    )


def stopping_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the stopping patterns of each route and direction, flagging the most common one.

    A pattern is a single string, so all distinct calls of a trip must be collected in one task to build it.
    """
    sorted_calls = F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id")))
    patterns = (
        distinct_calls(stop_times)
        .groupBy("trip_id")
        .agg(F.array_join(sorted_calls["stop_id"], PATTERN_SEPARATOR).alias("pattern"))
    )
    line_key = ["route_id", "direction_id"]
    counts = (
        lookup_join(trips.select("trip_id", *line_key).distinct(), patterns, "trip_id")
        .groupBy(*line_key, "pattern")
        .agg(F.count("*").alias("trip_count"))
    )
    main_patterns = counts.groupBy(*line_key).agg(
        F.min_by("pattern", F.struct(-F.col("trip_count"), "pattern")).alias("main")
    )
    return lookup_join(counts, main_patterns, line_key, null_safe=True).select(
        *line_key,
        "pattern",
        "trip_count",
        (F.col("pattern") == F.col("main")).alias("is_main")
    )


def trip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the origin, destination, call count, duration and distance of every planned trip."""
    return profile_trips(*read_tables(spark, data_dir, "stop_times", "stops"))


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopping patterns of every route and direction."""
    return stopping_patterns(*read_tables(spark, data_dir, "stop_times", "trips"))
