"""Reachability from a single origin.

Both searches add one train per iteration and run until convergence. They join stops to trips and trips back
to stops, which avoids enumerating every pair of stops that a trip connects.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_min,
)
from railtempo.plans.planned import (
    passenger_calls,
    filter_complete_stop_times,
    possible_transfers,
    running_days,
    with_station,
)
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize, materialize_with_metric

START_SECOND = 6 * HOUR


def find_busiest(df: DataFrame, column: str) -> object:
    """Return the value of `column` with the most distinct trips (the smallest on ties), or None if `df` is empty."""
    trip_counts = df.groupBy(column).agg(F.count_distinct("trip_id").alias("trips"))
    top_row = trip_counts.orderBy(F.desc("trips"), column).first()
    return top_row[column] if top_row else None


def fewest_trains(
    stop_times: DataFrame, stops: DataFrame, origin: str | None = None
) -> DataFrame:
    """Compute the minimum number of trains needed to reach each station, ignoring times; null if unreachable.

    `origin` is a station ID and defaults to the station with the most trips.
    """
    visits = materialize(
        with_station(filter_complete_stop_times(stop_times), stops)
        .groupBy("trip_id", "station_id")
        .agg(
            F.min("stop_sequence").alias("first_call"),
            F.max("stop_sequence").alias("last_call"),
        )
    )
    origin = find_busiest(visits, "station_id") if origin is None else origin
    distances = (
        visits.select("station_id")
        .distinct()
        .withColumn("trains", F.when(F.col("station_id") == origin, 0))
    )
    depth, frontier_size = 0, 1
    while frontier_size:
        boardings = (
            lookup_join(
                visits,
                distances.filter(F.col("trains") == depth),
                "station_id",
                "left_semi",
            )
            .groupBy("trip_id")
            .agg(F.min("first_call").alias("boarded_at"))
        )
        depth += 1
        reached = lookup_join(visits, boardings, "trip_id").filter(
            F.col("last_call") > F.col("boarded_at")
        )
        grouped = distances.union(reached.select("station_id", F.lit(depth))).groupBy(
            "station_id"
        )
        distances, frontier_size = materialize_with_metric(
            grouped.agg(F.min("trains").alias("trains")),
            F.count_if(F.col("trains") == depth),
            replacing=distances,
        )
    return distances


def _expand_rides(calls: DataFrame, frontier: DataFrame, split: bool) -> DataFrame:
    """Return the stops and arrival times reachable by boarding at a `frontier` stop at or after its `time`."""
    boardings = materialize(
        lookup_join(calls, frontier, "stop_id")
        .filter(F.col("departure_s") >= F.col("time"))
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "departure_s",
            F.lit(True).alias("boards"),
        )
    )
    # Spark knows the size of the materialized boardings. If it is small, only the boarded trips' calls are shuffled.
    boarded_calls = lookup_join(
        calls, boardings.select("trip_id"), "trip_id", "left_semi"
    )
    exits = (
        boarded_calls.filter(F.col("arrival_s").isNotNull())
        .drop("departure_s")
        .withColumn("boards", F.lit(False))
    )
    # Exits sort before boardings with the same stop_sequence, so the running minimum only covers earlier stops.
    return (
        with_running_aggregates(
            boardings.unionByName(exits, allowMissingColumns=True),
            ["trip_id"],
            ["stop_sequence", "boards", "stop_id"],
            {"first_departure": running_min(F.col("departure_s"))},
            split,
        )
        .filter(F.col("arrival_s") >= F.col("first_departure"))
        .select("stop_id", F.col("arrival_s").alias("time"))
    )


def earliest_arrivals(
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
    transfers: DataFrame,
    origin: str | None = None,
    service_date: date | None = None,
    start_s: int = START_SECOND,
) -> DataFrame:
    """Compute the earliest arrival, in timetable seconds, at each stop reachable from `origin` by rides and transfers.

    `origin` defaults to the stop with the most trips, and `service_date` to the date with the most trips.
    """
    trip_dates = running_days(trips, calendar_dates)
    origin = (
        find_busiest(filter_complete_stop_times(stop_times), "stop_id")
        if origin is None
        else origin
    )
    service_date = service_date or find_busiest(trip_dates, "service_date")
    active_trips = trip_dates.filter(F.col("service_date") == F.lit(service_date))
    calls = materialize(
        passenger_calls(lookup_join(stop_times, active_trips, "trip_id", "left_semi"))
    )
    split = has_large_group(calls, ["trip_id"])
    min_transfer_s = F.min(F.greatest("min_transfer_time", F.lit(0)))
    footpaths = materialize(
        possible_transfers(transfers, min_transfer_s).withColumnRenamed(
            "from_stop_id", "stop_id"
        )
    )

    frontier_size = int(origin is not None and service_date is not None)
    best_times = stop_times.sparkSession.range(frontier_size).select(
        F.lit(origin).cast("string").alias("stop_id"),
        F.lit(start_s).cast("bigint").alias("time"),
        F.lit(True).alias("new"),
    )
    while frontier_size:
        frontier = best_times.filter("new").drop("new")
        reached = lookup_join(
            frontier.union(_expand_rides(calls, frontier, split)),
            footpaths,
            "stop_id",
            "left",
        ).select(
            F.inline(
                F.array(
                    F.struct("stop_id", "time"),
                    F.struct(
                        F.col("to_stop_id").alias("stop_id"),
                        (F.col("time") + F.col("needed_s")).alias("time"),
                    ),
                )
            )
        )
        candidates = (
            reached.dropna()
            .withColumn("before", F.lit(None))
            .union(best_times.select("stop_id", "time", "time"))
        )
        is_improved = ~F.min("time").eqNullSafe(F.min("before"))
        merged = candidates.groupBy("stop_id").agg(
            F.min("time").alias("time"), is_improved.alias("new")
        )
        best_times, frontier_size = materialize_with_metric(
            merged, F.count_if("new"), replacing=best_times
        )
    return best_times.select("stop_id", F.lit(service_date).cast("date"), "time").toDF(
        "stop_id", "service_date", "arrival_s"
    )


def fewest_trains_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum number of trains from the busiest station to every other station."""
    return fewest_trains(*read_tables(spark, data_dir, "stop_times", "stops"))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the earliest arrivals from the busiest platform, departing at 06:00 on the busiest day."""
    return earliest_arrivals(
        *read_tables(
            spark, data_dir, "stop_times", "trips", "calendar_dates", "transfers"
        )
    )
