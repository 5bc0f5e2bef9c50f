"""Shared helpers for timetable reports.

The timetable is loaded without validation, so any ID may be null, duplicated or orphaned. If an ID has
conflicting values for an attribute, the smallest non-null value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import (
    seconds_interval,
    service_day_start,
    timetable_seconds,
)
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_last,
)

# Enum values from the GTFS specification.
SERVICE_ADDED, SERVICE_REMOVED = 1, 2
STATION = 1
NOT_AVAILABLE = 1
TRANSFER_IMPOSSIBLE = 3


def attribute_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the smallest non-null value of `column` per key, omitting keys that have none."""
    return df.dropna(subset=[key, column]).groupBy(key).agg(F.min(column).alias(column))


def with_route(df: DataFrame, trips: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `route_id` of each row's trip."""
    return lookup_join(
        df, attribute_by_key(trips, "trip_id", "route_id"), "trip_id", how
    )


def with_station(
    df: DataFrame,
    stops: DataFrame,
    stop_col: str = "stop_id",
    output_col: str = "station_id",
) -> DataFrame:
    """Add the parent station of each row's stop, falling back to the stop itself if it has no parent."""
    parents = attribute_by_key(stops, "stop_id", "parent_station").toDF(
        stop_col, output_col
    )
    return lookup_join(df, parents, stop_col, "left").withColumn(
        output_col, F.coalesce(output_col, stop_col)
    )


def running_days(trips: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return each `trip_id` with every `service_date` on which one of its services is added and not removed."""
    exception_type = F.col("exception_type")
    service_days = (
        calendar_dates.dropna(subset=["service_id", "date"])
        .filter(exception_type.isin(SERVICE_ADDED, SERVICE_REMOVED))
        .groupBy("service_id", F.col("date").alias("service_date"))
        .agg(F.bool_and(exception_type == SERVICE_ADDED).alias("runs"))
        .filter("runs")
    )
    trip_services = trips.select("trip_id", "service_id").dropna().distinct()
    return (
        lookup_join(trip_services, service_days, "service_id")
        .select("trip_id", "service_date")
        .distinct()
    )


def planned_timestamp(seconds_col: str) -> Column:
    """Convert timetable seconds to a timestamp using the row's `service_date`."""
    return service_day_start("service_date") + seconds_interval(seconds_col)


def arrival_calls(stop_times: DataFrame) -> DataFrame:
    """Return the `trip_id`, `stop_id` and time in timetable seconds (`second`) of every valid arrival."""
    return stop_times.select(
        "trip_id", "stop_id", timetable_seconds("arrival_time").alias("second")
    ).dropna()


def planned_arrivals(
    calls: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Expand `arrival_calls` to one `planned_arrival` timestamp for each date on which the trip runs."""
    referenced_trips = lookup_join(
        trips, calls.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    dated_calls = lookup_join(
        calls, running_days(referenced_trips, calendar_dates), "trip_id"
    )
    return dated_calls.select(
        "trip_id", "stop_id", planned_timestamp("second").alias("planned_arrival")
    )


def filter_complete_stop_times(stop_times: DataFrame) -> DataFrame:
    """Drop stop times with a null `trip_id`, `stop_sequence` or `stop_id`."""
    return stop_times.dropna(subset=["trip_id", "stop_sequence", "stop_id"])


def distinct_calls(stop_times: DataFrame) -> DataFrame:
    return (
        filter_complete_stop_times(stop_times)
        .select("trip_id", "stop_sequence", "stop_id")
        .distinct()
    )


def passenger_calls(stop_times: DataFrame) -> DataFrame:
    """Return distinct calls with pickup (`departure_s`) and drop-off (`arrival_s`) seconds, null if unavailable."""

    def seconds_if_available(type_col: str, time_col: str) -> Column:
        return F.when(
            ~F.col(type_col).eqNullSafe(NOT_AVAILABLE), timetable_seconds(time_col)
        )

    return (
        filter_complete_stop_times(stop_times)
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            seconds_if_available("pickup_type", "departure_time").alias("departure_s"),
            seconds_if_available("drop_off_type", "arrival_time").alias("arrival_s"),
        )
        .distinct()
    )


def time_span() -> tuple[Column, Column]:
    """Return min and max aggregates over the valid arrival and departure times, in timetable seconds."""
    times = timetable_seconds("arrival_time"), timetable_seconds("departure_time")
    return F.min(F.least(*times)), F.max(F.greatest(*times))


def station_steps(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each distinct call with its `station_id` and the previous call's station as `previous_id`."""
    return with_running_aggregates(
        with_station(distinct_calls(stop_times), stops),
        ["trip_id"],
        ["stop_sequence", "stop_id"],
        {"previous_id": running_last(F.col("station_id"))},
        split=has_large_group(stop_times, ["trip_id"]),
    )


def station_links(calls: DataFrame) -> DataFrame:
    """Build edges `(a, b)` from a trip's stations to its smallest station ID, with the same connectivity as all pairs."""
    visits = calls.select("trip_id", F.col("station_id").alias("a")).distinct()
    return lookup_join(
        visits, visits.groupBy("trip_id").agg(F.min("a").alias("b")), "trip_id"
    ).select("a", "b")


def possible_transfers(transfers: DataFrame, duration_agg: Column) -> DataFrame:
    """Return stop pairs with `duration_agg` as `needed_s`, excluding transfers that any row marks as impossible."""
    is_forbidden = F.bool_or(F.col("transfer_type").eqNullSafe(TRANSFER_IMPOSSIBLE))
    return (
        transfers.dropna(subset=["from_stop_id", "to_stop_id"])
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            is_forbidden.alias("forbidden"),
            duration_agg.cast("bigint").alias("needed_s"),
        )
        .filter(~F.col("forbidden"))
        .drop("forbidden")
    )
