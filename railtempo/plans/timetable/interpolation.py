"""Interpolation of missing or malformed planned times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import timetable_seconds
from railtempo.operators.ordered import (
    with_running_aggregates,
    running_last,
    materialize_and_check_skew,
    running_sum,
)
from railtempo.plans.planned import filter_complete_stop_times
from railtempo.sources.tables import read_table

_CALL_KEY = ["trip_id", "stop_sequence", "stop_id"]


def interpolate_times(stop_times: DataFrame) -> DataFrame:
    """Return each call's `arrival_s` and `departure_s`, with their `source`: given, interpolated or unknown.

    A call without a valid time is interpolated between its trip's nearest timed calls: by distance if the three
    distances strictly increase, otherwise by position. Times before the first or after the last timed call stay null.
    """
    arrival, departure = (
        F.min(timetable_seconds(name)).cast("double")
        for name in ("arrival_time", "departure_time")
    )
    distance = F.col("shape_dist_traveled")
    calls = filter_complete_stop_times(stop_times).groupBy(*_CALL_KEY)
    calls = calls.agg(
        F.coalesce(arrival, departure).alias("arrival_s"),
        F.coalesce(departure, arrival).alias("departure_s"),
        F.min(F.when(F.abs(distance) < float("inf"), distance)).alias("km"),
    )
    calls, is_skewed = materialize_and_check_skew(calls, ["trip_id"])
    has_time = F.col("arrival_s").isNotNull()
    last_timed_call = running_last(
        F.when(has_time, F.struct("place", "km", "arrival_s", "departure_s"))
    )
    calls = with_running_aggregates(
        calls, ["trip_id"], _CALL_KEY[1:], {"place": running_sum(F.lit(1))}, is_skewed
    )
    calls = with_running_aggregates(
        calls, ["trip_id"], ["place"], {"before": last_timed_call}, is_skewed
    )
    calls = with_running_aggregates(
        calls.withColumn("left", -F.col("place")),
        ["trip_id"],
        ["left"],
        {"after": last_timed_call},
        is_skewed,
    )

    by_distance, by_position = (
        F.expr(f"({name} - before.{name}) / (after.{name} - before.{name})")
        for name in ("km", "place")
    )
    fraction = F.when(
        F.expr("before.km < km AND km < after.km"), by_distance
    ).otherwise(by_position)
    interpolated = F.col("before.departure_s") + fraction * (
        F.col("after.arrival_s") - F.col("before.departure_s")
    )
    source = (
        F.when(has_time, "given")
        .when(interpolated.isNotNull(), "interpolated")
        .otherwise("unknown")
    )
    times = (
        F.coalesce(name, interpolated).alias(name)
        for name in ("arrival_s", "departure_s")
    )
    return calls.select(*_CALL_KEY, *times, source.alias("source"))


def stop_times_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each call's planned times, interpolating those missing between two timed calls."""
    return interpolate_times(read_table(spark, data_dir, "stop_times"))
