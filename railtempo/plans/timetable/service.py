"""Daily planned service levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.clock import timetable_seconds
from railtempo.operators.joins import lookup_join
from railtempo.plans.planned import (
    NOT_AVAILABLE,
    attribute_by_key,
    planned_timestamp,
    running_days,
    time_span,
)
from railtempo.sources.tables import read_tables


def dated_calls(
    stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Expand each distinct call to one row per service date, with its times as UTC timestamps."""
    calls = stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        timetable_seconds("arrival_time").alias("arrival_s"),
        timetable_seconds("departure_time").alias("departure_s"),
    ).distinct()
    return lookup_join(calls, running_days(trips, calendar_dates), "trip_id").select(
        "service_date",
        "trip_id",
        "stop_sequence",
        "stop_id",
        planned_timestamp("arrival_s").alias("arrival_utc"),
        planned_timestamp("departure_s").alias("departure_utc"),
    )


def measure_headways(
    stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Aggregate boardable departures per day and stop: count, first and last time, and maximum headway."""
    departures = (
        stop_times.filter(~F.col("pickup_type").eqNullSafe(NOT_AVAILABLE))
        .select(
            "trip_id", "stop_id", timetable_seconds("departure_time").alias("second")
        )
        .dropna()
        .distinct()
    )
    # Pre-aggregate so that each window partition has at most one row per second of the service day.
    counts_per_second = (
        lookup_join(departures, running_days(trips, calendar_dates), "trip_id")
        .groupBy("service_date", "stop_id", "second")
        .count()
    )
    stop_window = Window.partitionBy("service_date", "stop_id").orderBy("second")
    headway = F.coalesce(
        F.col("second") - F.lag("second").over(stop_window),
        F.when(F.col("count") > 1, 0),
    )
    return (
        counts_per_second.withColumn("wait", headway)
        .groupBy("service_date", "stop_id")
        .agg(
            F.sum("count").alias("departures"),
            F.min("second").alias("first_s"),
            F.max("second").alias("last_s"),
            F.max("wait").alias("max_gap_s"),
        )
    )


def service_by_agency(
    agency: DataFrame,
    feed_info: DataFrame,
    routes: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    stop_times: DataFrame,
) -> DataFrame:
    """Compute trip count, route count and running time per agency and day of the timetable's validity period."""
    start = F.min("feed_start_date")
    end = F.max("feed_end_date")
    valid_days = feed_info.agg(F.when(start <= end, F.sequence(start, end))).scalar()
    agency_date_spine = (
        agency.filter(F.col("agency_id").isNotNull())
        .groupBy("agency_id")
        .agg(F.min("agency_name").alias("agency_name"))
        .withColumn("days", valid_days)
        .select("agency_id", F.explode("days").alias("service_date"), "agency_name")
    )
    earliest, latest = time_span()
    durations = stop_times.groupBy("trip_id").agg((latest - earliest).alias("duration"))
    agency_trips = lookup_join(
        attribute_by_key(trips, "trip_id", "route_id").join(
            durations, "trip_id", "left"
        ),
        attribute_by_key(routes, "route_id", "agency_id"),
        "route_id",
    )
    daily_service = (
        running_days(trips, calendar_dates)
        .join(agency_trips, "trip_id")
        .groupBy("agency_id", "service_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.sum("duration").alias("service_seconds"),
        )
    )
    return agency_date_spine.join(
        daily_service, ["agency_id", "service_date"], "left"
    ).fillna(0)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned service level per platform and day."""
    return measure_headways(
        *read_tables(spark, data_dir, "stop_times", "trips", "calendar_dates")
    )


def agency_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned service per agency and day, including days with no service."""
    tables = "agency", "feed_info", "routes", "trips", "calendar_dates", "stop_times"
    return service_by_agency(*read_tables(spark, data_dir, *tables))
