"""Build the as-run timetable of planned and actual times, partitioned by service date.

Realtime reports are matched to planned events by scheduled timestamp rather than report date. This keeps an
overnight train in a single run and treats two visits to the same stop as separate calls.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    epoch,
    epoch_micros,
    local_time,
    microsecond_interval,
    seconds_interval,
    timetable_seconds,
    interval_to_seconds,
)
from railtempo.operators.asof import asof_join
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_last,
)
from railtempo.operators.tasks import estimate_task_count
from railtempo.plans.observed import is_plausible
from railtempo.plans.planned import (
    filter_complete_stop_times,
    planned_timestamp,
    running_days,
)
from railtempo.schemas import DATE, INSTANT, INT, LONG, TEXT, struct
from railtempo.sources.tables import read_tables
from railtempo.storage.lake import Lake
from railtempo.storage.scratch import materialize
from railtempo.storage.tables import DailyTable

MATCH_WITHIN_SECONDS = 6 * HOUR

_RUN_KEYS = ["service_date", "trip_id"]
_STOP_KEYS = ["trip_id", "stop_id"]
_EVENT_KEYS = [*_STOP_KEYS, "event"]
_EVENT_ORDER_COLUMNS = ["stop_sequence", "stop_id", "event"]
_EVENT_TYPES = ("arrival", "departure")


def events_as_run(lake: Lake) -> DailyTable:
    key_schema = struct(
        service_date=DATE, trip_id=TEXT, stop_sequence=INT, stop_id=TEXT, event=TEXT
    )
    schema = struct(
        key_schema, planned_time=INSTANT, actual_time=INSTANT, delay_s=LONG, source=TEXT
    )
    return lake.daily("gold/events_as_run", schema, ["service_date"])


def _explode_events(**column_builders: Callable[[str], Column]) -> Column:
    """Explode each row into an arrival and a departure `event`, calling each column builder with the event type."""
    events = (
        F.struct(
            F.lit(event).alias("event"),
            *(build(event).alias(name) for name, build in column_builders.items()),
        )
        for event in _EVENT_TYPES
    )
    return F.inline(F.array(*events))


def _get_latest_reports(trip_updates: DataFrame) -> DataFrame:
    """Return the latest plausible `report` for each event key and scheduled time (`at`)."""
    events = _explode_events(
        time=lambda event: F.col(f"{event}_time"),
        delay=lambda event: F.col(f"{event}_delay"),
    )
    return (
        trip_updates.select(*_STOP_KEYS, "recuperation_date", events)
        .filter(F.col("time").isNotNull() & is_plausible("delay"))
        .groupBy(
            *_EVENT_KEYS,
            epoch_micros(F.col("time") - seconds_interval("delay")).alias("at"),
        )
        .agg(F.max(F.struct("recuperation_date", "time")).alias("report"))
    )


def _get_planned_events(calls: DataFrame) -> DataFrame:
    """Unpivot the calls' arrival and departure times into `event` and `second`, dropping invalid times."""
    return (
        calls.select("*", _explode_events(second=F.col))
        .drop(*_EVENT_TYPES)
        .dropna(subset="second")
    )


def _is_within_match_window(planned_micros: Column) -> Column:
    return (
        F.abs(F.col("at") - planned_micros) <= MATCH_WITHIN_SECONDS * MICROS_PER_SECOND
    )


def _match_reports(
    trip_updates: DataFrame, calls: DataFrame, runs: DataFrame
) -> DataFrame:
    """Match each report to its event's `stop_sequence` and `service_date`. The trip might not run on that date.

    If a trip visits a stop once, only one service date can match, and it is derived from the timestamp. Only stops
    visited more than once are expanded across all service dates for a nearest-match as-of join.
    """
    single_call_aggs = (
        F.min(name).alias(name) for name in ("stop_sequence", *_EVENT_TYPES)
    )
    stops = calls.groupBy(*_STOP_KEYS).agg(
        (F.count("*") > 1).alias("repeated"), *single_call_aggs
    )
    service_noon = (
        epoch()
        + microsecond_interval() * F.col("at")
        + seconds_interval(12 * HOUR - F.col("second"))
    )
    output_columns = [*_RUN_KEYS, *_EVENT_ORDER_COLUMNS, "report"]
    num_partitions = estimate_task_count(
        calls.sparkSession, trip_updates.count() + calls.count()
    )
    reports = materialize(
        _get_latest_reports(trip_updates.repartition(num_partitions, *_STOP_KEYS))
        .join(
            stops.repartition(num_partitions, *_STOP_KEYS).hint("shuffle_hash"),
            _STOP_KEYS,
        )
        .withColumn("second", F.expr("if(event = 'arrival', arrival, departure)"))
        .withColumn("service_date", local_time(service_noon).cast("date"))
        .filter(
            F.col("repeated")
            | _is_within_match_window(epoch_micros(planned_timestamp("second")))
        )
        .select(*output_columns, F.expr("if(repeated, at, NULL) AS at"))
    )

    repeated_stop_events = _get_planned_events(
        lookup_join(calls, stops.filter("repeated"), _STOP_KEYS, "left_semi")
    )
    deduped_events = repeated_stop_events.groupBy(*_EVENT_KEYS, "second").agg(
        F.min("stop_sequence").alias("stop_sequence")
    )
    candidates = lookup_join(deduped_events, runs, "trip_id")
    candidates = candidates.groupBy(
        *_EVENT_KEYS, epoch_micros(planned_timestamp("second")).alias("at")
    )
    candidates = candidates.agg(
        F.min(F.struct("stop_sequence", "service_date")).alias("call")
    )
    ambiguous_reports = reports.filter("at IS NOT NULL").select(
        *_EVENT_KEYS, "at", "report"
    )
    matches = asof_join(ambiguous_reports, candidates, _EVENT_KEYS, "at", nearest=True)
    matches = materialize(
        matches.filter(_is_within_match_window(F.col("match.at"))).select(
            *_EVENT_KEYS, "match.call.*", "report"
        )
    )
    return reports.filter("at IS NULL").select(*output_columns).unionByName(matches)


def build_run_events(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Return every planned arrival and departure of each reported run, with `actual_time` and `delay_s`.

    Each report is matched to the nearest planned event within six hours for the same trip, stop and event type.
    Unmatched events forward-fill the last reported delay with `source` set to `carried`, or `unknown` if there is none.
    """
    time_aggs = (
        F.min(timetable_seconds(f"{event}_time")).alias(event) for event in _EVENT_TYPES
    )
    calls = materialize(
        filter_complete_stop_times(stop_times)
        .groupBy(*_STOP_KEYS, "stop_sequence")
        .agg(*time_aggs)
    )
    runs = materialize(running_days(trips, calendar_dates))
    reports = _match_reports(trip_updates, calls, runs)
    reported_runs = materialize(
        reports.select(*_RUN_KEYS).distinct().join(runs, _RUN_KEYS, "left_semi")
    )
    combined = _get_planned_events(
        lookup_join(calls, reported_runs, "trip_id")
    ).unionByName(reports, allowMissingColumns=True)

    # A single range shuffle co-locates reports with their events and runs, and limits each task to writing a few dates.
    split_groups = has_large_group(_get_planned_events(calls), ["trip_id"])
    events = (
        combined.repartitionByRange(
            estimate_task_count(combined.sparkSession, combined.count()),
            *_RUN_KEYS,
            *(_EVENT_ORDER_COLUMNS if split_groups else []),
        )
        .groupBy(*_RUN_KEYS, *_EVENT_ORDER_COLUMNS)
        .agg(
            F.min("second").alias("second"),
            F.max("report")["time"].alias("reported_time"),
        )
        .filter("second IS NOT NULL")
        .withColumn("planned_time", planned_timestamp("second"))
    )
    delay = interval_to_seconds(F.col("reported_time") - F.col("planned_time"))
    events = with_running_aggregates(
        events,
        _RUN_KEYS,
        _EVENT_ORDER_COLUMNS,
        {"carried": running_last(delay)},
        split_groups,
    )
    source = (
        F.when(delay.isNotNull(), "reported")
        .when(F.isnotnull("carried"), "carried")
        .otherwise("unknown")
    )
    return events.withColumns(
        {
            "actual_time": F.coalesce(
                "reported_time", F.col("planned_time") + seconds_interval("carried")
            ),
            "delay_s": F.coalesce(delay, "carried"),
            "source": source,
        }
    )


def write_events_as_run(
    lake: Lake,
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Overwrite the affected service date partitions and return the table. Requires all updates for those dates."""
    table = events_as_run(lake)
    table.replace_partitions(
        build_run_events(trip_updates, stop_times, trips, calendar_dates),
        clustered=True,
    )
    return table.read()


def as_run_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the planned and actual event times of every reported run to a temporary lake and return them."""
    inputs = read_tables(
        spark, data_dir, "trip_updates", "stop_times", "trips", "calendar_dates"
    )
    return write_events_as_run(Lake.temporary(spark), *inputs)
