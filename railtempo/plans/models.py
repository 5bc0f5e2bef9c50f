"""The four warehouse models and the dashboard query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.text import terminal
from railtempo.operators.data_tests import DataTest
from railtempo.operators.joins import lookup_join
from railtempo.operators.ranks import rank_descending
from railtempo.storage.scratch import materialize

ROUTE_TESTS = (
    DataTest("unique", "route_id"),
    DataTest("not_null", "route_id"),
    DataTest("not_null", "terminal_station_1"),
    DataTest("not_null", "terminal_station_2"),
)


def build_trip_dimension(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each trip's route and direction, without filtering or deduplicating."""
    return trips.select("trip_id", "route_id", "direction_id", *extra_columns)


def build_route_dimension(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each route's names and parse the first two segments of its long name as terminal stations."""
    return routes.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        terminal("route_long_name", 1).alias("terminal_station_1"),
        terminal("route_long_name", 2).alias("terminal_station_2"),
        *extra_columns,
    )


def build_delay_fact(trip_updates: DataFrame, dim_trips: DataFrame) -> DataFrame:
    """Inner join stop updates to trips to add the route. Duplicate trip rows produce duplicate fact rows.

    `date` is the processing date. If `dim_trips` has a `run_date` column, it is included in the join key.
    """
    join_keys = (
        ["trip_id", "run_date"] if "run_date" in dim_trips.columns else ["trip_id"]
    )
    # A shuffle hash join holds one partition of trips per task; a sort-merge join would sort the much larger updates.
    return lookup_join(
        trip_updates,
        dim_trips.select(*join_keys, "route_id").hint("shuffle_hash"),
        join_keys,
    ).select(
        "trip_id",
        "route_id",
        "arrival_time",
        F.col("arrival_delay").alias("trip_delay"),
        "recuperation_date",
        F.col("run_date").alias("date"),
    )


def latest_arrivals(df: DataFrame) -> DataFrame:
    """Return the maximum `arrival_time` per `trip_id`, or null for trips that have none.

    The result is materialized so that Spark knows its size when deciding whether a downstream join needs a shuffle.
    """
    return materialize(
        df.groupBy("trip_id").agg(F.max("arrival_time").alias("arrival_time"))
    )


def filter_to_latest_arrival(df: DataFrame) -> DataFrame:
    """Keep the rows with each trip's latest arrival time, including ties.

    Joins on trip and time instead of using a window, so a heavily skewed trip is never buffered in a single task.
    """
    return lookup_join(
        df, latest_arrivals(df), ["trip_id", "arrival_time"], "left_semi"
    )


def final_delay_by_route(fact: DataFrame) -> DataFrame:
    """Compute the mean delay per route over the fact rows at each trip's latest arrival."""
    return (
        filter_to_latest_arrival(fact)
        .groupBy("route_id")
        .agg(F.avg("trip_delay").alias("mean_delay"))
    )


def rank_route_names(fact: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Rank route names by descending mean delay over all stop updates. Routes with the same name are combined."""
    route_totals = fact.groupBy("route_id").agg(
        F.count("trip_delay").alias("updates"), F.sum("trip_delay").alias("delay_sum")
    )
    mean_delays = (
        lookup_join(
            dim_routes.select("route_id", "route_long_name"), route_totals, "route_id"
        )
        .groupBy("route_long_name")
        .agg((F.sum("delay_sum") / F.sum("updates")).alias("mean_trip_delay"))
    )
    ranked = rank_descending(mean_delays, "mean_trip_delay", "position")
    return ranked.select("route_long_name", "mean_trip_delay", "position").orderBy(
        "position"
    )
