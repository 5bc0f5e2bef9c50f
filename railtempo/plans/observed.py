"""Shared helpers for reports on real-time updates.

A *run* is a trip on one processing date, and a *call* is a run at one stop. Each call appears in many snapshots,
first as a prediction and then as an actual, so most reports first deduplicate to the latest update per call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR, MINUTE, epoch
from railtempo.sources.tables import find_lake_for_table, read_tables
from railtempo.storage.derived import DerivedDailyTable
from railtempo.storage.lake import Lake

RUN_KEY = ("run_date", "trip_id")
CALL_KEY = (*RUN_KEY, "stop_id")

LATE_SECONDS = 5 * MINUTE
MAX_PLAUSIBLE_DELAY_SECONDS = 6 * HOUR


def is_late(delay_col: str = "arrival_delay") -> Column:
    return F.col(delay_col) > LATE_SECONDS


def is_plausible(delay_col: str = "arrival_delay") -> Column:
    """Check whether a delay is in the plausible range. Feeds with the wrong date report delays of about 24 hours."""
    return F.col(delay_col).between(
        -MAX_PLAUSIBLE_DELAY_SECONDS, MAX_PLAUSIBLE_DELAY_SECONDS
    )


def has_feed_time() -> Column:
    """Check whether an update's snapshot has a feed timestamp."""
    return F.col("recuperation_date") != epoch()


def filter_arrivals(trip_updates: DataFrame) -> DataFrame:
    """Keep updates that have an arrival time. Without one, the arrival delay is just a default value."""
    return trip_updates.filter(F.col("arrival_time").isNotNull())


def last_report(event: str = "arrival") -> Column:
    """Return an aggregate for the latest arrival or departure update, ordered by snapshot time and then event time."""
    update = F.struct("recuperation_date", f"{event}_time", f"{event}_delay")
    return F.max(F.when(F.col(f"{event}_time").isNotNull(), update))


def final_calls(trip_updates: DataFrame) -> DataFrame:
    """Return the `recuperation_date`, `arrival_time` and `arrival_delay` of the latest update for each call."""
    return (
        filter_arrivals(trip_updates)
        .groupBy(*CALL_KEY)
        .agg(last_report().alias("last"))
        .select(*CALL_KEY, "last.*")
    )


def stored_final_calls(lake: Lake) -> DerivedDailyTable:
    """Return the derived daily table that stores `final_calls` for the lake's trip updates."""
    return DerivedDailyTable(
        lake.trip_updates(), f"{lake.root}/gold/final_calls", final_calls
    )


def read_last_arrivals(
    spark: SparkSession, data_dir: str, *other_tables: str
) -> list[DataFrame]:
    """Read the updates needed for exact `final_calls`, `late_calls` and `final_runs`, followed by `other_tables`.

    For a lake, returns only the latest update per call and skips the snapshots of days that are already precomputed.
    """
    lake = find_lake_for_table(spark, data_dir, "trip_updates")
    if lake and lake.trip_updates().days():
        return [
            stored_final_calls(lake).read(),
            *read_tables(spark, data_dir, *other_tables),
        ]
    return read_tables(spark, data_dir, "trip_updates", *other_tables)


def late_calls(trip_updates: DataFrame) -> DataFrame:
    """Return calls with a non-empty `stop_id` that are late according to their latest update."""
    return final_calls(trip_updates.filter(F.col("stop_id") != "")).filter(is_late())


def final_runs(trip_updates: DataFrame) -> DataFrame:
    """Return each run's `final_delay`: the most recently reported delay for its last arrival."""
    return (
        filter_arrivals(trip_updates)
        .groupBy(*RUN_KEY)
        .agg(last_report()["arrival_delay"].alias("final_delay"))
    )


def first_and_final_delays(trip_updates: DataFrame) -> DataFrame:
    """Return each run's `first_delay` and `final_delay` from its latest snapshot with plausible arrivals.

    Runs with only one distinct arrival time in that snapshot are excluded.
    """
    negated_arrival = epoch() - F.col("arrival_time")
    first_arrival = F.max(
        F.struct("recuperation_date", negated_arrival, "arrival_delay", "arrival_time")
    )
    return (
        filter_arrivals(trip_updates)
        .filter(is_plausible())
        .groupBy(*RUN_KEY)
        .agg(first_arrival.alias("first"), last_report().alias("final"))
        .filter(F.col("first.arrival_time") < F.col("final.arrival_time"))
        .select(
            *RUN_KEY,
            F.col("first.arrival_delay").alias("first_delay"),
            F.col("final.arrival_delay").alias("final_delay"),
        )
    )


def fact_totals(
    trip_updates: DataFrame,
    trips: DataFrame,
    by: Sequence[str] = (),
    trip_columns: Sequence[str] = ("route_id",),
) -> DataFrame:
    """Compute delay fact totals grouped by trip, `trip_columns` from the trips and `by` columns from the updates.

    Returns `updates` and `delay_sum`, plus `timed_updates` and `timed_delay_sum` for updates with an arrival time.
    Both sides are pre-aggregated, then joined and multiplied, which avoids building the fact table.
    """
    has_arrival = F.col("arrival_time").isNotNull()
    measures = {
        "updates": F.count("*"),
        "delay_sum": F.sum("arrival_delay"),
        "timed_updates": F.count_if(has_arrival),
        "timed_delay_sum": F.sum(F.when(has_arrival, F.col("arrival_delay"))),
    }
    totals = trip_updates.groupBy("trip_id", *by).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    trip_counts = trips.groupBy("trip_id", *trip_columns).agg(
        F.count("*").alias("copies")
    )
    return trip_counts.join(totals, "trip_id").select(
        "trip_id",
        *trip_columns,
        *by,
        *((F.col(name) * F.col("copies")).alias(name) for name in measures),
    )


def mean_from_totals(sum_col: str = "delay_sum", count_col: str = "updates") -> Column:
    """Return an aggregate that computes the mean from partial sums and counts; null if the total count is zero."""
    return F.try_divide(F.sum(sum_col), F.sum(count_col))
