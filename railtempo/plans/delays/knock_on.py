"""Delay propagation between trains: missed connections and knock-on delay chains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.aggregates import share
from railtempo.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, epoch_micros
from railtempo.operators.asof import asof_join
from railtempo.operators.forest import find_roots
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_last,
    get_max_group_rows,
)
from railtempo.operators.tasks import estimate_task_count
from railtempo.operators.tuning import small_splits
from railtempo.plans.observed import (
    CALL_KEY,
    RUN_KEY,
    last_report,
    late_calls,
    read_last_arrivals,
)
from railtempo.plans.planned import possible_transfers
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.scratch import materialize, materialize_with_metric

CONNECTION_WITHIN_SECONDS = HOUR
FOLLOWS_WITHIN_SECONDS = 30 * MINUTE

# Width of the time buckets in a stop's timeline, as a multiple of the maximum wait for a connection.
_WAITS_PER_PERIOD = 4


def _event(event_type: str) -> Column:
    """Aggregate a call's arrival or departure into its scheduled time (`due`, microseconds) and `delay` (seconds)."""
    latest_update = last_report(event_type)
    delay = latest_update[f"{event_type}_delay"]
    scheduled_time = (
        epoch_micros(latest_update[f"{event_type}_time"]) - delay * MICROS_PER_SECOND
    )
    return F.struct(scheduled_time.alias("due"), delay.alias("delay")).alias(event_type)


def _time_bucket(time_micros: Column, max_wait_micros: int) -> Column:
    return F.call_function(
        "div", time_micros, F.lit(_WAITS_PER_PERIOD * max_wait_micros)
    )


def _build_timeline(
    calls: DataFrame, transfer_links: DataFrame, max_wait_micros: int
) -> DataFrame:
    """Union scheduled departures and passenger ready times, bucketed by `stop_id` and `period`, with times negated.

    A departure is replicated into the previous bucket if a passenger from that bucket could still be waiting.
    """
    arrivals = calls.filter(F.col("arrival.due").isNotNull()).withColumnRenamed(
        "stop_id", "from_stop_id"
    )
    ready_time = F.col("arrival.due") + F.col("needed_s") * MICROS_PER_SECOND
    scheduled_departure = F.col("departure.due")
    passengers = lookup_join(arrivals, transfer_links, "from_stop_id").select(
        F.col("to_stop_id").alias("stop_id"),
        _time_bucket(ready_time, max_wait_micros).alias("period"),
        (-ready_time).alias("countdown"),
        (-F.col("arrival.delay")).alias("earliness"),
        "trip_id",
        "from_stop_id",
        "needed_s",
    )
    departures = calls.filter(scheduled_departure.isNotNull()).select(
        "stop_id",
        F.explode(
            F.sequence(
                _time_bucket(scheduled_departure - max_wait_micros, max_wait_micros),
                _time_bucket(scheduled_departure, max_wait_micros),
            )
        ).alias("period"),
        (-scheduled_departure).alias("countdown"),
        (-F.col("departure.delay")).alias("earliness"),
        "trip_id",
    )
    return passengers.unionByName(departures, allowMissingColumns=True)


def _with_connection(
    timeline: DataFrame, row_count: int, max_bucket_rows: int
) -> DataFrame:
    """Return passenger rows with their `connection`: the first other trip scheduled to depart once they are ready.

    Each stop and time bucket is scanned in reverse chronological order. This gives every passenger the next
    departure and, as a fallback if that is their own trip, the following departure of a different trip.
    """
    partition_keys = ["stop_id", "period"]
    order_columns = ["countdown", "is_passenger", "earliness", "trip_id"]
    is_skewed = max_bucket_rows > get_max_group_rows(timeline.sparkSession)
    if not is_skewed:
        timeline = timeline.repartition(
            estimate_task_count(timeline.sparkSession, row_count), *partition_keys
        )
    timeline = timeline.withColumn("is_passenger", F.isnotnull("from_stop_id"))
    departure = F.when(
        ~F.col("is_passenger"), F.struct("countdown", "earliness", "trip_id")
    )
    is_other_trip = F.col("next.trip_id") != F.col("trip_id")
    fallback_departure = F.when(~F.col("is_passenger") & is_other_trip, F.col("next"))
    timeline = with_running_aggregates(
        timeline,
        partition_keys,
        order_columns,
        {"next": running_last(departure)},
        is_skewed,
    )
    timeline = with_running_aggregates(
        timeline,
        partition_keys,
        order_columns,
        {"next_but_other": running_last(fallback_departure)},
        is_skewed,
    )
    connection = F.when(is_other_trip, F.col("next")).otherwise(F.col("next_but_other"))
    return timeline.filter("is_passenger").withColumn("connection", connection)


def _estimate_timeline_size(
    calls: DataFrame, transfer_links: DataFrame, max_wait_micros: int
) -> tuple[int, int]:
    """Estimate the row counts of the whole timeline and of the largest time bucket at any stop."""
    bucket_counts = calls.groupBy(
        "stop_id",
        _time_bucket(F.coalesce("arrival.due", "departure.due"), max_wait_micros),
    ).count()
    stop_counts = bucket_counts.groupBy("stop_id").agg(
        F.sum("count").alias("calls"), F.max("count").alias("peak")
    )
    inbound_counts = lookup_join(
        transfer_links,
        stop_counts.withColumnRenamed("stop_id", "from_stop_id"),
        "from_stop_id",
    )
    grouped_by_stop = stop_counts.union(
        inbound_counts.select("to_stop_id", "calls", "peak")
    ).groupBy("stop_id")
    stop_totals = grouped_by_stop.agg(
        F.sum("calls").alias("calls"), F.sum("peak").alias("peak")
    )
    row_count, max_bucket_rows = stop_totals.agg(F.sum("calls"), F.max("peak")).first()
    return row_count or 0, max_bucket_rows or 0


def count_missed_connections(
    trip_updates: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Count, per transfer, the connections scheduled within an hour of arrival and how many were missed."""
    with small_splits(trip_updates.sparkSession):
        calls = materialize(
            trip_updates.groupBy(*CALL_KEY)
            .agg(_event("arrival"), _event("departure"))
            .drop("run_date")
        )
    transfer_links, min_transfer_seconds = materialize_with_metric(
        possible_transfers(transfers, F.coalesce(F.max("min_transfer_time"), F.lit(0))),
        F.min("needed_s"),
    )
    max_wait_micros = (
        CONNECTION_WITHIN_SECONDS - min(min_transfer_seconds or 0, 0)
    ) * MICROS_PER_SECOND
    scheduled_wait = F.col("countdown") - F.col("connection.countdown")
    is_missed = (
        scheduled_wait
        < (F.col("connection.earliness") - F.col("earliness")) * MICROS_PER_SECOND
    )
    return (
        _with_connection(
            _build_timeline(calls, transfer_links, max_wait_micros),
            *_estimate_timeline_size(calls, transfer_links, max_wait_micros),
        )
        .filter(
            scheduled_wait
            <= (CONNECTION_WITHIN_SECONDS - F.col("needed_s")) * MICROS_PER_SECOND
        )
        .groupBy("from_stop_id", F.col("stop_id").alias("to_stop_id"))
        .agg(
            F.count("*").alias("connections"),
            F.count_if(is_missed).alias("missed"),
            share(is_missed).alias("missed_share"),
        )
    )


def trace_late_runs(trip_updates: DataFrame) -> DataFrame:
    """Return each late run with the root run of its delay chain and its depth in that chain.

    A run's parent is the most recent late train in the preceding 30 minutes at the stop where it first became late.
    """
    run_key = F.struct(*RUN_KEY).alias("run")
    arrival_micros = epoch_micros("arrival_time").alias("at")
    late_arrivals = materialize(
        late_calls(trip_updates).select(run_key, "stop_id", arrival_micros)
    )
    delay_onsets = late_arrivals.groupBy("run").agg(
        F.min(F.struct("at", "stop_id")).alias("onset")
    )
    parent_candidates = late_arrivals.groupBy("stop_id", "at").agg(
        F.min("run").alias("parent")
    )
    matched = asof_join(
        delay_onsets.select(
            "run", "onset.stop_id", (F.col("onset.at") - MICROS_PER_SECOND).alias("at")
        ),
        parent_candidates,
        ["stop_id"],
        "at",
        split=has_large_group(late_arrivals, ["stop_id"]),
    )
    within_tolerance = (
        F.col("at") - F.col("match.at")
        <= (FOLLOWS_WITHIN_SECONDS - 1) * MICROS_PER_SECOND
    )
    parents = matched.select(
        F.col("run").alias("node"),
        F.when(within_tolerance, F.col("match.parent")).alias("parent"),
    )
    return find_roots(parents).select(
        "node.*", *(F.col("root")[key].alias(f"root_{key}") for key in RUN_KEY), "depth"
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the next scheduled connection is missed due to delays, per transfer."""
    return count_missed_connections(
        *read_tables(spark, data_dir, "trip_updates", "transfers")
    )


def knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every late run with the root of its knock-on delay chain."""
    return trace_late_runs(*read_last_arrivals(spark, data_dir))
