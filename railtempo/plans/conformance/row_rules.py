"""Cross-field validation rules within a single row, such as conditionally required and forbidden fields."""

from pyspark.sql import DataFrame

from railtempo.functions.clock import DAY
from railtempo.plans.conformance.findings import (
    check,
    error,
    non_null_count_sql,
    warning,
)
from railtempo.plans.conformance.opened import Timetables
from railtempo.plans.conformance.specification import FILE_SPECS

MAX_SHORT_NAME_LENGTH = 12
MIN_BRIGHTNESS_CONTRAST = 72
MIN_DAYS_AHEAD = 7

# `location_type` values as SQL string literals.
PLATFORM, STATION, ENTRANCE, NODE, BOARDING_AREA = (f"'{code}'" for code in range(5))


def _brightness(color: str) -> str:
    """Return a SQL expression for the luma (0-255) of an `RRGGBB` colour. It is null for any other format."""
    red, green, blue = (
        f"int(conv(substr({color}, {start}, 2), 16, 10))" for start in (1, 3, 5)
    )
    return f"if({color} RLIKE '^[0-9A-Fa-f]{{6}}$', 0.30 * {red} + 0.59 * {green} + 0.11 * {blue}, NULL)"


_IS_PUBLIC = (
    f"coalesce(location_type, {PLATFORM}) IN ({PLATFORM}, {STATION}, {ENTRANCE})"
)
_CONTRAST = f"abs({_brightness('route_color')} - {_brightness('route_text_color')})"
_LOCATION_COUNT = non_null_count_sql("stop_id", "location_group_id", "location_id")
_TIME_COUNT = non_null_count_sql("arrival_time", "departure_time")
_WINDOW_BOUND_COUNT = non_null_count_sql(
    "start_pickup_drop_off_window", "end_pickup_drop_off_window"
)
_IS_IN_SEAT_TRANSFER = "coalesce(transfer_type, '0') IN ('4', '5')"

ROW_RULES = {
    "stops": [
        error("stop_without_name", f"{_IS_PUBLIC} AND stop_name IS NULL"),
        error(
            "stop_without_position",
            f"{_IS_PUBLIC} AND {non_null_count_sql('stop_lat', 'stop_lon')} < 2",
        ),
        error(
            "station_with_parent",
            f"location_type = {STATION} AND parent_station IS NOT NULL",
        ),
        error(
            "location_without_parent",
            f"location_type IN ({ENTRANCE}, {NODE}, {BOARDING_AREA}) AND parent_station IS NULL",
        ),
        error(
            "forbidden_stop_access",
            f"stop_access IS NOT NULL AND (location_type != {PLATFORM} OR parent_station IS NULL)",
        ),
        warning(
            "position_near_origin",
            "abs(typed.stop_lat) <= 1 AND abs(typed.stop_lon) <= 1",
        ),
        warning("position_near_pole", "abs(typed.stop_lat) BETWEEN 89 AND 90"),
        warning("description_repeats_name", "lower(stop_desc) = lower(stop_name)"),
    ],
    "routes": [
        error(
            "route_without_name", "route_short_name IS NULL AND route_long_name IS NULL"
        ),
        warning(
            "short_name_too_long", f"length(route_short_name) > {MAX_SHORT_NAME_LENGTH}"
        ),
        warning(
            "long_name_repeats_short_name",
            "startswith(route_long_name || ' ', route_short_name || ' ')",
        ),
        warning(
            "description_repeats_name",
            "lower(route_desc) IN (lower(route_short_name), lower(route_long_name))",
        ),
        warning("low_color_contrast", f"{_CONTRAST} < {MIN_BRIGHTNESS_CONTRAST}"),
    ],
    "stop_times": [
        error("call_without_place", f"{_LOCATION_COUNT} = 0"),
        error("call_with_several_places", f"{_LOCATION_COUNT} > 1"),
        error("only_one_time", f"{_TIME_COUNT} = 1 OR {_WINDOW_BOUND_COUNT} = 1"),
        error("timepoint_without_times", f"timepoint = '1' AND {_TIME_COUNT} = 0"),
        error("departure_before_arrival", "typed.departure_time < typed.arrival_time"),
        error(
            "zone_without_window",
            f"coalesce(location_group_id, location_id) IS NOT NULL AND {_WINDOW_BOUND_COUNT} = 0",
        ),
        error("window_with_times", f"{_WINDOW_BOUND_COUNT} > 0 AND {_TIME_COUNT} > 0"),
        error(
            "window_with_regular_service",
            f"{_WINDOW_BOUND_COUNT} > 0 AND (coalesce(pickup_type, '0') IN ('0', '3') OR coalesce(drop_off_type, '0') = '0')",
        ),
        error(
            "period_reversed",
            "typed.end_pickup_drop_off_window <= typed.start_pickup_drop_off_window",
        ),
    ],
    "calendar": [error("period_reversed", "typed.end_date < typed.start_date")],
    "frequencies": [error("period_reversed", "typed.end_time <= typed.start_time")],
    "timeframes": [
        error("only_one_time", f"{non_null_count_sql('start_time', 'end_time')} = 1"),
        error("period_reversed", "typed.end_time <= typed.start_time"),
        error(
            "time_after_midnight", f"greatest(typed.start_time, typed.end_time) > {DAY}"
        ),
    ],
    "transfers": [
        error(
            "transfer_without_stops",
            f"NOT {_IS_IN_SEAT_TRANSFER} AND {non_null_count_sql('from_stop_id', 'to_stop_id')} < 2",
        ),
        error(
            "transfer_without_trips",
            f"{_IS_IN_SEAT_TRANSFER} AND {non_null_count_sql('from_trip_id', 'to_trip_id')} < 2",
        ),
        warning(
            "transfer_without_time", "transfer_type = '2' AND min_transfer_time IS NULL"
        ),
    ],
    "pathways": [
        error("two_way_exit_gate", "pathway_mode = '7' AND is_bidirectional = '1'"),
        warning("pathway_to_itself", "from_stop_id = to_stop_id"),
    ],
    "fare_transfer_rules": [
        error(
            "incomplete_duration_limit",
            f"{non_null_count_sql('duration_limit', 'duration_limit_type')} = 1",
        ),
        error(
            "misplaced_transfer_count",
            "(from_leg_group_id = to_leg_group_id) = (transfer_count IS NULL)",
        ),
        error(
            "invalid_transfer_count",
            "typed.transfer_count = 0 OR typed.transfer_count < -1",
        ),
    ],
    "booking_rules": [
        error(
            "notice_unlike_booking_type",
            "(booking_type = '1') = (prior_notice_duration_min IS NULL) "
            "OR (booking_type = '2') = (prior_notice_last_day IS NULL) "
            "OR (booking_type != '1' AND prior_notice_duration_max IS NOT NULL) "
            "OR (booking_type != '2' AND prior_notice_service_id IS NOT NULL) "
            "OR (booking_type = '0' AND prior_notice_start_day IS NOT NULL)",
        ),
        error(
            "incomplete_notice",
            f"{non_null_count_sql('prior_notice_last_day', 'prior_notice_last_time')} = 1 "
            f"OR {non_null_count_sql('prior_notice_start_day', 'prior_notice_start_time')} = 1",
        ),
        error(
            "period_reversed",
            "typed.prior_notice_duration_max < typed.prior_notice_duration_min "
            "OR typed.prior_notice_start_day < typed.prior_notice_last_day",
        ),
    ],
    "translations": [
        error(
            "unclear_translation_target",
            f"{non_null_count_sql('record_id', 'field_value')} != int(table_name != 'feed_info') "
            "OR (table_name = 'stop_times' AND record_id IS NOT NULL AND record_sub_id IS NULL)",
        ),
    ],
    "feed_info": [
        error("period_reversed", "typed.feed_end_date < typed.feed_start_date"),
        warning("validity_expired", "typed.feed_end_date < run_date"),
        warning(
            "validity_ends_soon",
            f"datediff(typed.feed_end_date, run_date) BETWEEN 0 AND {MIN_DAYS_AHEAD - 1}",
        ),
        warning(
            "no_validity_or_version",
            f"{non_null_count_sql('feed_start_date', 'feed_end_date', 'feed_version')} < 3",
        ),
        warning(
            "no_contact", "feed_contact_email IS NULL AND feed_contact_url IS NULL"
        ),
    ],
    "attributions": [
        error(
            "attribution_with_several_targets",
            f"{non_null_count_sql('agency_id', 'route_id', 'trip_id')} > 1",
        ),
        warning(
            "attribution_without_role",
            "('1' IN (is_producer, is_operator, is_authority)) IS NOT TRUE",
        ),
    ],
}


def check_rows(timetables: Timetables, table: str) -> DataFrame:
    """Apply a table's row-level rules, using the first column in its specification as each finding's example."""
    return check(
        timetables.table(table),
        table,
        *ROW_RULES[table],
        example=FILE_SPECS[table].columns[0],
    )
