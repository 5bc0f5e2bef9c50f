"""Train dwell times and passenger wait times at stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.aggregates import share
from railtempo.functions.clock import (
    MINUTE,
    local_time,
    seconds_interval,
    slot,
    interval_to_seconds,
)
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import with_running_aggregates, running_last
from railtempo.plans.observed import is_plausible, last_report
from railtempo.sources.tables import read_table, read_tables

OVERRUN_SECONDS = MINUTE

_SERVICE_KEY = ["route_id", "direction_id", "stop_id"]


def measure_dwells(trip_updates: DataFrame) -> DataFrame:
    """Compute mean planned and actual dwell time per stop, and the share of calls that overran by a minute or more.

    Stop calls are deduplicated by trip, stop and planned arrival, regardless of when they were reported. Each call
    uses its latest report that has plausible delays and a departure time at or after its arrival time.
    """
    dwell = interval_to_seconds(F.col("departure_time") - F.col("arrival_time")).alias(
        "dwell"
    )
    overrun = (F.col("departure_delay") - F.col("arrival_delay")).alias("overrun")
    calls = (
        trip_updates.filter(
            is_plausible("arrival_delay") & is_plausible("departure_delay")
        )
        .filter(
            (F.col("stop_id") != "")
            & (F.col("departure_time") >= F.col("arrival_time"))
        )
        .groupBy(
            "trip_id",
            "stop_id",
            F.col("arrival_time") - seconds_interval("arrival_delay"),
        )
        .agg(F.max(F.struct("recuperation_date", dwell, overrun)).alias("last"))
        .select("stop_id", "last.*")
    )
    return calls.groupBy("stop_id").agg(
        F.count("*").alias("calls"),
        F.avg(F.col("dwell") - F.col("overrun")).alias("planned_dwell_s"),
        F.avg("dwell").alias("real_dwell_s"),
        share(F.col("overrun") >= OVERRUN_SECONDS).alias("overrun_share"),
    )


def measure_waits(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute mean planned, actual and excess passenger wait time per route, direction and stop.

    Passengers are assumed to arrive at random, so a headway of `h` seconds has weight `h` and a mean wait of `h / 2`.
    Bunching therefore increases the wait, while a uniform delay does not. Planned and actual headways are computed
    per day from the same reported departures, so gaps in the feed do not count as excess wait. Departures are
    deduplicated by trip, stop and planned time, and assigned to the local date of that planned time, regardless of
    when they were reported.
    """
    planned_departure = F.col("departure_time") - seconds_interval("departure_delay")
    calls = (
        trip_updates.filter(
            F.isnotnull("departure_time")
            & is_plausible("departure_delay")
            & (F.col("stop_id") != "")
        )
        .groupBy("trip_id", "stop_id", planned_departure.alias("due"))
        .agg(last_report("departure")["departure_time"].alias("left"))
    )
    trip_routes = (
        trips.select("trip_id", "route_id", "direction_id")
        .dropna(subset="route_id")
        .distinct()
    )
    times_by_basis = F.create_map(
        F.lit("planned"), slot("due", 1), F.lit("real"), slot("left", 1)
    )
    day = local_time("due").cast("date").alias("day")
    departures = (
        lookup_join(calls, trip_routes, "trip_id")
        .select(*_SERVICE_KEY, day, F.explode(times_by_basis).alias("basis", "at"))
        .distinct()
    )
    headways = with_running_aggregates(
        departures,
        [*_SERVICE_KEY, "day", "basis"],
        ["at"],
        {"previous": running_last(F.col("at"))},
    )

    def mean_wait(basis: str) -> Column:
        headway = F.when(F.col("basis") == basis, F.col("at") - F.col("previous")).cast(
            "double"
        )
        return (F.sum(headway * headway) / (2 * F.sum(headway))).alias(
            f"{basis}_wait_s"
        )

    waits = headways.groupBy(*_SERVICE_KEY).agg(mean_wait("planned"), mean_wait("real"))
    excess_wait = F.col("real_wait_s") - F.col("planned_wait_s")
    return waits.withColumn("excess_wait_s", excess_wait).filter(
        excess_wait.isNotNull()
    )


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dwell times per stop, showing where trains exceed their planned dwell."""
    return measure_dwells(read_table(spark, data_dir, "trip_updates"))


def excess_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the excess passenger wait time caused by irregular headways."""
    return measure_waits(*read_tables(spark, data_dir, "trip_updates", "trips"))
