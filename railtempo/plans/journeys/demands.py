"""Journey queries for the reports: alternatives to cancelled trains, and end-to-end journeys for each route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import from_epoch, service_day_start, slot
from railtempo.functions.csv_values import parse_value
from railtempo.operators.joins import lookup_join
from railtempo.plans.journeys.search import earliest_journeys, timed_stop_times
from railtempo.plans.planned import running_days, with_station
from railtempo.schemas import DATE
from railtempo.sources.feed import TRIP_CANCELLED
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize

_RUN_KEY = ["trip_id", "service_date"]
_TIMETABLE_TABLES = ("stop_times", "trips", "calendar_dates", "stops")


def cancelled_runs(feed_entities: DataFrame) -> DataFrame:
    """Return the `trip_id` and `service_date` of runs marked cancelled in the latest snapshot that contains them."""
    trip = F.col("trip_update.trip")
    service_date = F.when(trip["start_date"].isNull(), F.col("run_date")).otherwise(
        parse_value(trip["start_date"], DATE)
    )
    cancelled_at = F.max(
        F.when(trip["schedule_relationship"] == TRIP_CANCELLED, F.col("feed_ts"))
    )
    return (
        feed_entities.filter(F.col("trip_update").isNotNull())
        .groupBy(F.col("id").alias("trip_id"), service_date.alias("service_date"))
        .agg((cancelled_at == F.max("feed_ts")).alias("cancelled"))
        .filter("cancelled")
        .select(*_RUN_KEY)
    )


def with_run_endpoints(
    runs: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add each run's `from_station`, `to_station`, and `start` and `end` times. Round trips are dropped."""
    call = F.struct("stop_sequence", "stop_id", "arrives", "departs")
    endpoints = (
        timed_stop_times(stop_times)
        .groupBy("trip_id")
        .agg(F.min(call).alias("first"), F.max(call).alias("last"))
    )
    day_start = slot(service_day_start("service_date"), 1)
    runs_with_times = lookup_join(runs, endpoints, "trip_id").select(
        *runs.columns,
        F.col("first.stop_id").alias("from_stop"),
        F.col("last.stop_id").alias("to_stop"),
        (day_start + F.col("first.departs")).alias("start"),
        (day_start + F.col("last.arrives")).alias("end"),
    )
    runs_with_stations = with_station(
        with_station(runs_with_times, stops, "from_stop", "from_station"),
        stops,
        "to_stop",
        "to_station",
    )
    return materialize(runs_with_stations.filter("from_station != to_station"))


def alternatives_to_cancelled(
    feed_entities: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    stops: DataFrame,
) -> DataFrame:
    """Find the earliest arrival at each cancelled run's destination using other trains, and the number of rides."""
    runs = running_days(trips, calendar_dates)
    cancellations = materialize(cancelled_runs(feed_entities))
    queries = with_run_endpoints(
        runs.join(cancellations, _RUN_KEY, "left_semi"), stop_times, stops
    )
    return earliest_journeys(
        queries, stop_times, stops, runs.join(cancellations, _RUN_KEY, "left_anti")
    ).select(
        *_RUN_KEY,
        "from_station",
        "to_station",
        from_epoch("end").alias("planned_arrival"),
        from_epoch("arrival").alias("best_arrival"),
        "rides",
    )


def journeys_along_routes(
    stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame, stops: DataFrame
) -> DataFrame:
    """Find the earliest-arrival journey between the endpoints of the first planned run of each route and direction.

    The search starts at that run's departure time. `gain_s` is the time saved compared with that run, using any
    trains and transfers. The search horizon is unbounded, so the gain can be negative if passengers cannot ride
    that run from end to end.
    """
    runs = materialize(running_days(trips, calendar_dates))
    first_runs = with_run_endpoints(
        runs.groupBy("trip_id").agg(F.min("service_date").alias("service_date")),
        stop_times,
        stops,
    )
    trip_routes = trips.select("trip_id", "route_id", "direction_id").dropna(
        subset="route_id"
    )
    earliest_run = F.min(
        F.struct("start", "trip_id", "from_station", "to_station", "end")
    ).alias("first")
    queries = (
        lookup_join(trip_routes, first_runs, "trip_id")
        .groupBy("route_id", "direction_id")
        .agg(earliest_run)
    )
    queries = materialize(queries.select("route_id", "direction_id", "first.*"))
    return earliest_journeys(
        queries, stop_times, stops, runs, horizon_s=None, likely_by="end"
    ).select(
        "route_id",
        "direction_id",
        "trip_id",
        "from_station",
        "to_station",
        from_epoch("start").alias("departure"),
        from_epoch("end").alias("planned_arrival"),
        from_epoch("arrival").alias("best_arrival"),
        "rides",
        (F.col("end") - F.col("arrival")).alias("gain_s"),
    )


def cancellation_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest alternative arrival at the destination of every cancelled train."""
    return alternatives_to_cancelled(
        *read_tables(spark, data_dir, "feed_entities", *_TIMETABLE_TABLES)
    )


def route_end_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fastest journey between the endpoints of every route, showing where other trains arrive sooner."""
    return journeys_along_routes(*read_tables(spark, data_dir, *_TIMETABLE_TABLES))
