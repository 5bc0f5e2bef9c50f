"""GTFS-realtime specification and best-practice rules that can be validated without a timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import MINUTE, slot
from railtempo.operators.ordered import with_running_aggregates, running_last
from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    Rule,
    check,
    union_findings,
    error,
    non_null_count_sql,
    warning,
)
from railtempo.plans.conformance.opened import Feeds
from railtempo.plans.conformance.values import parsed
from railtempo.plans.observed import MAX_PLAUSIBLE_DELAY_SECONDS

KNOWN_VERSIONS = ("1.0", "2.0")
CLOCK_SLACK_SECONDS = MINUTE
STALE_AFTER_SECONDS = 90
MAX_METRES_PER_SECOND = 140

# The specification's ScheduleRelationship enum values for trips and for stops.
SCHEDULED = 0
ADDED = 1
UNSCHEDULED = 2
CANCELLED = 3
REPLACEMENT = 5
DUPLICATED = 6
DELETED = 7
NEW = 8
NO_DATA, LAST_STOP_RELATIONSHIP = 2, 3

# Unix timestamps for the years 2005 and 2100. A value outside this range is in another unit, such as milliseconds.
_EARLIEST, _LATEST = 1_104_537_600, 4_102_444_800


def _invalid_unix_time_rule(*time_exprs: str) -> Rule:
    return error(
        "no_unix_time",
        " OR ".join(
            f"{expr} NOT BETWEEN {_EARLIEST} AND {_LATEST}" for expr in time_exprs
        ),
    )


def _measured_after_header_rule() -> Rule:
    return error(
        "measured_after_header",
        f"timestamp <= {_LATEST} AND timestamp > nullif(feed_ts, 0)",
    )


def _parts(feeds: Feeds, entity_type: str) -> DataFrame:
    """Select the entities of one type and flatten their fields into columns."""
    return feeds.entities.filter(F.isnotnull(entity_type)).select(
        DOWNLOAD_ID, "id", "feed_ts", f"{entity_type}.*"
    )


def trip_descriptors(feeds: Feeds) -> DataFrame:
    """Extract and flatten the trip descriptors of all trip updates, vehicles and alerts."""
    alert_trips = F.coalesce("alert.informed_entity.trip", F.array())
    trips = F.array_compact(
        F.concat(F.array("trip_update.trip", "vehicle.trip"), alert_trips)
    )
    return feeds.entities.select(DOWNLOAD_ID, F.inline(trips)).fillna(
        {"schedule_relationship": SCHEDULED}
    )


def check_headers(feeds: Feeds) -> DataFrame:
    """Flag feeds that fail to decode, are empty, or have an invalid or stale header."""
    readable_feeds = feeds.downloads.filter("problem IS NULL").withColumn(
        "fetched_ts", slot("fetched_at", 1)
    )
    return union_findings(
        check(
            feeds.downloads,
            "feed",
            error("unreadable_feed", "problem IS NOT NULL"),
            warning("empty_feed", "entities = 0"),
            example="problem",
        ),
        check(
            readable_feeds,
            "header.version",
            error("missing_required_value", "version IS NULL"),
            error("invalid_value", f"version NOT IN {KNOWN_VERSIONS}"),
            example="version",
        ),
        check(
            readable_feeds,
            "header.incrementality",
            error(
                "missing_required_value", "incrementality IS NULL AND version = '2.0'"
            ),
            error("unknown_code", "incrementality NOT IN (0, 1)"),
            example="incrementality",
        ),
        check(
            readable_feeds,
            "header.timestamp",
            error("missing_required_value", "feed_ts = 0"),
            _invalid_unix_time_rule("nullif(feed_ts, 0)"),
            error(
                "made_after_fetch",
                f"feed_ts <= {_LATEST} AND feed_ts > fetched_ts + {CLOCK_SLACK_SECONDS}",
            ),
            warning(
                "stale_feed",
                f"feed_ts >= {_EARLIEST} AND feed_ts < fetched_ts - {STALE_AFTER_SECONDS}",
            ),
            example="feed_ts",
        ),
    )


def check_succession(feeds: Feeds) -> DataFrame:
    """Flag header timestamps that decrease between consecutive fetches, or stay the same while the content changes."""
    order_by = ["fetched_at", DOWNLOAD_ID]
    timestamped_feeds = feeds.downloads.filter("feed_ts != 0").select(
        "network_id", *order_by, "feed_ts", "digest"
    )
    return check(
        with_running_aggregates(
            timestamped_feeds,
            ["network_id"],
            order_by,
            {"before": running_last(F.struct("feed_ts", "digest"))},
        ),
        "header.timestamp",
        error("older_than_fetch_before", "feed_ts < before.feed_ts"),
        error(
            "changed_under_same_time",
            "feed_ts = before.feed_ts AND digest != before.digest",
        ),
        example="feed_ts",
    )


def check_entities(feeds: Feeds) -> DataFrame:
    """Flag entities that fail to decode, lack an id, or don't have exactly one payload."""
    payload_count = non_null_count_sql(
        "trip_update", "vehicle", "alert", "shape", "stop", "trip_modifications"
    )
    return check(
        feeds.entities,
        "entity",
        error("malformed_entity", "malformed"),
        error("entity_without_id", "NOT malformed AND coalesce(id, '') = ''"),
        error(
            "entity_without_content",
            f"NOT malformed AND is_deleted IS NOT TRUE AND {payload_count} = 0",
        ),
        error("entity_with_several_contents", f"{payload_count} > 1"),
        error("deletion_in_full_dataset", "is_deleted AND incrementality = 0"),
        example="id",
    )


def check_repeats(feeds: Feeds) -> DataFrame:
    """Flag duplicate entities, trip runs and vehicles within a feed."""
    run_key = F.concat_ws(
        ",",
        *(
            f"trip_update.trip.{name}"
            for name in ("trip_id", "start_date", "start_time")
        ),
    )
    keys = {
        "entity.id": F.col("id"),
        "trip_update.trip": F.when(F.isnotnull("trip_update.trip.trip_id"), run_key),
        "vehicle.vehicle.id": F.col("vehicle.vehicle.id"),
    }
    key_map = F.create_map(
        *(part for field, value in keys.items() for part in (F.lit(field), value))
    )
    key_counts = (
        feeds.entities.select(DOWNLOAD_ID, F.explode(key_map).alias("field", "value"))
        .filter("value != ''")
        .groupBy(DOWNLOAD_ID, "field", "value")
        .agg(F.count("*").alias("copies"))
    )
    return check(
        key_counts,
        F.col("field"),
        error("repeated_key", "copies > 1"),
        example="value",
        weight="copies",
    )


def check_descriptors(feeds: Feeds) -> DataFrame:
    """Flag trip descriptors that are malformed or don't identify a trip."""
    valid_relationships = (
        SCHEDULED,
        ADDED,
        UNSCHEDULED,
        CANCELLED,
        REPLACEMENT,
        DUPLICATED,
        DELETED,
        NEW,
    )
    fallback_field_count = non_null_count_sql(
        "route_id", "direction_id", "start_time", "start_date"
    )
    parsed_start_cols = {
        "day": parsed(F.col("start_date"), "date"),
        "second": parsed(F.col("start_time"), "time"),
    }
    return check(
        trip_descriptors(feeds).withColumns(parsed_start_cols),
        "trip",
        error("trip_not_identified", f"trip_id IS NULL AND {fallback_field_count} < 4"),
        error("invalid_start_date", "start_date IS NOT NULL AND day IS NULL"),
        error("invalid_start_time", "start_time IS NOT NULL AND second IS NULL"),
        error(
            "unknown_code",
            f"schedule_relationship NOT IN {valid_relationships} OR direction_id NOT IN (0, 1)",
        ),
        example="coalesce(trip_id, route_id)",
    )


def check_trip_updates(feeds: Feeds) -> DataFrame:
    """Flag trip updates that lack a trip or stops, or whose stops are out of order."""
    stop_time_lambda = (
        "stop -> coalesce(nullif(stop.arrival.time, 0), nullif(stop.departure.time, 0))"
    )
    updates = _parts(feeds, "trip_update").selectExpr(
        "*",
        "array_compact(stop_time_update.stop_sequence) AS sequences",
        f"array_compact(transform(stop_time_update, {stop_time_lambda})) AS times",
        f"coalesce(trip.schedule_relationship, {SCHEDULED}) NOT IN {CANCELLED, DUPLICATED, DELETED} AS needs_stops",
    )
    return check(
        updates,
        "trip_update",
        error("trip_update_without_trip", "trip IS NULL"),
        error("trip_update_without_stops", "stop_time_update IS NULL AND needs_stops"),
        error(
            "stops_out_of_order", "sequences != sort_array(array_distinct(sequences))"
        ),
        error("times_run_backwards", "times != sort_array(times)"),
        _invalid_unix_time_rule("timestamp"),
        _measured_after_header_rule(),
        # The specification allows this, but the warehouse uses the entity id as the trip id.
        warning("entity_id_is_not_trip_id", "trip.trip_id != id"),
        example="id",
    )


def check_stop_updates(feeds: Feeds) -> DataFrame:
    """Flag stop time updates that don't identify a stop, or whose events are missing, empty or inconsistent."""
    updates = _parts(feeds, "trip_update").select(
        DOWNLOAD_ID, "id", F.inline("stop_time_update")
    )
    event_count = non_null_count_sql("arrival", "departure")
    event_cols = ("arrival", "departure")
    has_empty_event = " OR ".join(
        f"({event} IS NOT NULL AND coalesce({event}.time, {event}.delay) IS NULL)"
        for event in event_cols
    )
    has_implausible_delay = " OR ".join(
        f"abs(bigint({event}.delay)) > {MAX_PLAUSIBLE_DELAY_SECONDS}"
        for event in event_cols
    )
    return check(
        updates.fillna({"schedule_relationship": SCHEDULED}),
        "stop_time_update",
        error("stop_not_identified", "stop_id IS NULL AND stop_sequence IS NULL"),
        error(
            "stop_without_event",
            f"schedule_relationship = {SCHEDULED} AND {event_count} = 0",
        ),
        error(
            "event_despite_no_data",
            f"schedule_relationship = {NO_DATA} AND {event_count} > 0",
        ),
        error(
            "event_without_time_or_delay",
            f"schedule_relationship = {SCHEDULED} AND ({has_empty_event})",
        ),
        error("departure_before_arrival", "nullif(departure.time, 0) < arrival.time"),
        error(
            "unknown_code",
            f"schedule_relationship NOT BETWEEN 0 AND {LAST_STOP_RELATIONSHIP}",
        ),
        error(
            "negative_uncertainty",
            "least(arrival.uncertainty, departure.uncertainty) < 0",
        ),
        _invalid_unix_time_rule("arrival.time", "departure.time"),
        warning("implausible_delay", has_implausible_delay),
        example="id",
    )


def check_vehicles(feeds: Feeds) -> DataFrame:
    """Flag vehicles with invalid positions, speeds or timestamps."""
    has_valid_coordinates = (
        "abs(position.latitude) <= 90 AND abs(position.longitude) <= 180"
    )
    return check(
        _parts(feeds, "vehicle"),
        "vehicle",
        error(
            "invalid_position",
            f"position IS NOT NULL AND ({has_valid_coordinates}) IS NOT TRUE",
        ),
        error("invalid_bearing", "position.bearing NOT BETWEEN 0 AND 360"),
        error(
            "unknown_code",
            "current_status NOT BETWEEN 0 AND 2 OR congestion_level NOT BETWEEN 0 AND 4 "
            "OR occupancy_status NOT BETWEEN 0 AND 8",
        ),
        _invalid_unix_time_rule("timestamp"),
        _measured_after_header_rule(),
        warning(
            "implausible_speed",
            f"position.speed NOT BETWEEN 0 AND {MAX_METRES_PER_SECOND}",
        ),
        warning("vehicle_without_id", "vehicle.id IS NULL"),
        example="id",
    )


def check_alerts(feeds: Feeds) -> DataFrame:
    """Flag alerts with missing or invalid informed entities, text, active periods or codes."""
    selector_count = non_null_count_sql(
        *(
            f"one.{name}"
            for name in ("agency_id", "route_id", "route_type", "trip", "stop_id")
        )
    )
    has_missing_languages = " OR ".join(
        f"size(filter({text_col}.translation, one -> one.language IS NULL)) > 1"
        for text_col in ("header_text", "description_text")
    )
    return check(
        _parts(feeds, "alert"),
        "alert",
        error(
            "alert_without_target",
            f"informed_entity IS NULL OR exists(informed_entity, one -> {selector_count} = 0)",
        ),
        error(
            "direction_without_route",
            "exists(informed_entity, one -> one.direction_id IS NOT NULL AND one.route_id IS NULL)",
        ),
        error(
            "alert_without_text",
            "header_text.translation IS NULL OR description_text.translation IS NULL",
        ),
        error("translation_without_language", has_missing_languages),
        error(
            "period_without_bounds",
            "exists(active_period, one -> coalesce(one.start, one.end) IS NULL)",
        ),
        error("period_reversed", "exists(active_period, one -> one.end < one.start)"),
        error(
            "unknown_code", "cause NOT BETWEEN 1 AND 13 OR effect NOT BETWEEN 1 AND 11"
        ),
        example="id",
    )


def check_additions(feeds: Feeds) -> DataFrame:
    """Flag incomplete shapes, stops and detours that a feed adds to the timetable."""
    detour_col = "trip_modifications"
    # An encoded polyline has a latitude and a longitude per point, each as continuation characters plus a terminator.
    is_valid_polyline = (
        "shape.encoded_polyline RLIKE '^(?:[_-~]*+[?-^][_-~]*+[?-^]){2,}+$'"
    )
    has_location_and_name = "abs(stop.stop_lat) <= 90 AND abs(stop.stop_lon) <= 180 AND stop.stop_name.translation IS NOT NULL"
    is_start_missing = "one.start_stop_selector.stop_sequence IS NULL AND one.start_stop_selector.stop_id IS NULL"
    travel_times = "array_compact(one.replacement_stops.travel_time_to_stop)"
    service_dates = F.transform(
        f"{detour_col}.service_dates", lambda day: parsed(day, "date")
    )
    return check(
        feeds.entities.filter(
            f"{non_null_count_sql('shape', 'stop', detour_col)} > 0"
        ).withColumn("days", service_dates),
        "entity",
        error(
            "incomplete_shape",
            f"shape IS NOT NULL AND (shape.id IS NOT NULL AND {is_valid_polyline}) IS NOT TRUE",
        ),
        error(
            "incomplete_stop",
            f"stop IS NOT NULL AND (stop.id IS NOT NULL AND {has_location_and_name}) IS NOT TRUE",
        ),
        error(
            "detour_without_trips",
            f"{detour_col} IS NOT NULL AND forall({detour_col}.selected_trips, one -> one.trip_ids IS NOT NULL) IS NOT TRUE",
        ),
        error(
            "detour_without_valid_days",
            f"{detour_col} IS NOT NULL AND exists(days, day -> day IS NULL) IS NOT FALSE",
        ),
        error(
            "detour_without_start",
            f"{detour_col} IS NOT NULL AND exists({detour_col}.modifications, one -> {is_start_missing}) IS NOT FALSE",
        ),
        error(
            "times_run_backwards",
            f"exists({detour_col}.modifications, one -> {travel_times} != sort_array({travel_times}))",
        ),
        example="id",
    )
