"""Consistency rules between a feed and the timetable in effect for its network and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.plans.conformance.feed_rules import (
    ADDED,
    CANCELLED,
    NEW,
    SCHEDULED,
    trip_descriptors,
)
from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    check,
    union_findings,
    error,
)
from railtempo.plans.conformance.opened import Feeds, Timetables
from railtempo.plans.conformance.specification import WEEKDAYS
from railtempo.plans.conformance.values import parsed
from railtempo.plans.downloads.feeds import match_effective_timetables
from railtempo.sources.downloads import deduplicate_downloads, readable
from railtempo.storage.scratch import materialize

_ARCHIVE_ID = "archive_id"
_TRIP_KEY = (_ARCHIVE_ID, "trip_id")


def match_effective_archives(feeds: Feeds, timetables: Timetables) -> DataFrame:
    """Map each feed's id to its effective timetable's `archive_id`. Feeds predating the first timetable are dropped."""
    exports = readable(deduplicate_downloads(timetables.downloads, DOWNLOAD_ID))
    archives = exports.select(
        "network_id",
        F.col("run_date").alias("timetable_date"),
        F.col(DOWNLOAD_ID).alias(_ARCHIVE_ID),
    )
    daily_archives = lookup_join(
        match_effective_timetables(feeds.downloads, exports),
        archives,
        ["network_id", "timetable_date"],
    )
    return lookup_join(
        feeds.downloads, daily_archives, ["network_id", "run_date"]
    ).select(DOWNLOAD_ID, _ARCHIVE_ID)


def _with_archive_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(DOWNLOAD_ID, _ARCHIVE_ID)


def _count_distinct_rows(df: DataFrame, in_force: DataFrame) -> DataFrame:
    """Drop feed rows with nulls, deduplicate the rest with a `copies` count, and join each to its archive id."""
    return lookup_join(
        df.dropna().groupBy(*df.columns).agg(F.count("*").alias("copies")),
        in_force,
        DOWNLOAD_ID,
    )


def check_mentions(
    feeds: Feeds, timetables: Timetables, in_force: DataFrame
) -> DataFrame:
    """Flag referenced ids that are missing from the timetable, and added trips that already exist in it."""

    def select_references(
        df: DataFrame, field: str, value: Column, is_new: Column | bool = False
    ) -> DataFrame:
        id_name = field.rpartition(".")[2]
        selected_df = df.select(
            DOWNLOAD_ID, F.lit(field), F.lit(id_name), F.lit(is_new), value
        )
        return selected_df.toDF(DOWNLOAD_ID, "field", "id_name", "is_new", "value")

    trips = trip_descriptors(feeds)
    entities = feeds.entities
    referenced_ids = union_findings(
        select_references(
            trips,
            "trip.trip_id",
            F.col("trip_id"),
            F.col("schedule_relationship").isin(ADDED, NEW),
        ),
        select_references(trips, "trip.route_id", F.col("route_id")),
        select_references(
            entities,
            "stop_time_update.stop_id",
            F.explode("trip_update.stop_time_update.stop_id"),
        ),
        select_references(entities, "vehicle.stop_id", F.col("vehicle.stop_id")),
        *(
            select_references(
                entities,
                f"informed_entity.{name}",
                F.explode(f"alert.informed_entity.{name}"),
            )
            for name in ("agency_id", "route_id", "stop_id")
        ),
    )
    join_keys = [_ARCHIVE_ID, "id_name", "value"]
    defined_ids = _with_archive_id(
        timetables.values.filter("defines AND is_key")
    ).select(*join_keys, "defines")
    return check(
        lookup_join(
            _count_distinct_rows(referenced_ids, in_force),
            defined_ids,
            join_keys,
            "left",
        ),
        F.col("field"),
        error("not_in_timetable", "defines IS NULL AND NOT is_new"),
        error("added_trip_in_timetable", "defines AND is_new"),
        example="value",
        weight="copies",
    )


def _trip_attributes(trips: DataFrame, source_id_col: str) -> DataFrame:
    unpivot_sql = "stack(2, 'trip.route_id', route_id, 'trip.direction_id', string(direction_id)) AS (field, value)"
    return trips.selectExpr(source_id_col, "trip_id", unpivot_sql)


def _format_call(sequence: Column | None, stop_id: Column | None) -> Column:
    """Format a call as `sequence@stop_id`, leaving missing parts empty."""
    return F.concat_ws("", F.lit(sequence).cast("string"), F.lit("@"), F.lit(stop_id))


def check_statements(
    feeds: Feeds, timetables: Timetables, in_force: DataFrame
) -> DataFrame:
    """Flag routes, directions and calls reported for a scheduled trip that don't match the timetable."""
    field = F.lit("stop_time_update").alias("field")
    sequence = F.col("stop_sequence")
    stop_id = F.col("stop_id")
    updates = feeds.entities.filter(
        f"coalesce(trip_update.trip.schedule_relationship, {SCHEDULED}) = {SCHEDULED}"
    )
    reported_calls = (
        updates.select(
            DOWNLOAD_ID,
            "trip_update.trip.trip_id",
            F.inline("trip_update.stop_time_update"),
        )
        .filter(sequence.isNotNull() | stop_id.isNotNull())
        .select(DOWNLOAD_ID, "trip_id", field, _format_call(sequence, stop_id))
    )
    trips, stop_times = (
        _with_archive_id(timetables.table(name)) for name in ("trips", "stop_times")
    )
    reported_values = _count_distinct_rows(
        _trip_attributes(trip_descriptors(feeds), DOWNLOAD_ID).union(reported_calls),
        in_force,
    )
    reported_values = materialize(
        lookup_join(
            reported_values, trips.select(*_TRIP_KEY).distinct(), _TRIP_KEY, "left_semi"
        )
    )

    # An update may identify its call by stop sequence, stop id or both.
    stop_times = stop_times.select(*_TRIP_KEY, "typed.stop_sequence", "stop_id")
    call_keys = F.explode(
        F.array(
            _format_call(sequence, stop_id),
            _format_call(sequence, None),
            _format_call(None, stop_id),
        )
    )
    scheduled_calls = lookup_join(
        stop_times,
        reported_values.select(*_TRIP_KEY).distinct(),
        _TRIP_KEY,
        "left_semi",
    ).select(*_TRIP_KEY, field, call_keys)
    scheduled_values = _trip_attributes(trips, _ARCHIVE_ID).union(scheduled_calls)
    return check(
        lookup_join(
            reported_values, scheduled_values, scheduled_values.columns, "left_anti"
        ),
        F.col("field"),
        error("unlike_planned_trip", "true"),
        example="trip_id || ': ' || value",
        weight="copies",
    )


def check_running_days(
    feeds: Feeds, timetables: Timetables, in_force: DataFrame
) -> DataFrame:
    """Flag scheduled trips reported for a date on which their service doesn't run."""
    scheduled_trips = trip_descriptors(feeds).filter(
        F.col("schedule_relationship").isin(SCHEDULED, CANCELLED)
    )
    runs = _count_distinct_rows(
        scheduled_trips.select(
            DOWNLOAD_ID, "trip_id", parsed(F.col("start_date"), "date").alias("date")
        ),
        in_force,
    )
    weekdays = F.array(*WEEKDAYS.split()).alias("weekdays")
    calendar = timetables.by_id(
        "calendar", "service_id", "typed.start_date", "typed.end_date", weekdays
    )
    exceptions = timetables.table("calendar_dates").groupBy(
        DOWNLOAD_ID, "service_id", "typed.date"
    )
    exceptions = exceptions.agg(
        F.bool_and(F.col("exception_type") != "2").alias("is_added")
    )

    runs = lookup_join(
        runs,
        _with_archive_id(timetables.by_id("trips", "trip_id", "service_id")),
        _TRIP_KEY,
    )
    runs = lookup_join(
        runs, _with_archive_id(calendar), [_ARCHIVE_ID, "service_id"], "left"
    )
    runs = lookup_join(
        runs, _with_archive_id(exceptions), [_ARCHIVE_ID, "service_id", "date"], "left"
    )
    is_regular_service_day = (
        "date BETWEEN start_date AND end_date AND weekdays[weekday(date)] = '1'"
    )
    return check(
        runs,
        "trip.start_date",
        error(
            "trip_does_not_run_that_day",
            f"NOT coalesce(is_added, {is_regular_service_day}, false)",
        ),
        example="trip_id",
        weight="copies",
    )
