"""File and field definitions from the GTFS Schedule specification."""

import math
from collections.abc import Iterator
from typing import NamedTuple


class FileSpec(NamedTuple):
    """The primary key, required (non-null) columns and optional columns of a GTFS CSV file."""

    key: list[str]
    required: list[str]
    optional: list[str]

    @property
    def columns(self) -> list[str]:
        return self.required + self.optional


def _file(key: str, required: str, optional: str = "") -> FileSpec:
    """Build a `FileSpec` from space-separated column names. A key of `*` means all columns."""
    return FileSpec(
        (f"{required} {optional}" if key == "*" else key).split(),
        required.split(),
        optional.split(),
    )


WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday"
_TRANSFER_KEY = (
    "from_stop_id to_stop_id from_route_id to_route_id from_trip_id to_trip_id"
)
_FARE_LEG_COLUMNS = (
    "network_id from_area_id to_area_id from_timeframe_group_id to_timeframe_group_id"
)
_FARE_TRANSFER_KEY = (
    "from_leg_group_id to_leg_group_id fare_product_id transfer_count duration_limit"
)

FILE_SPECS = {
    "agency": _file(
        "agency_id",
        "agency_name agency_url agency_timezone",
        "agency_id agency_lang agency_phone agency_fare_url agency_email cemv_support",
    ),
    "stops": _file(
        "stop_id",
        "stop_id",
        "stop_code stop_name tts_stop_name stop_desc stop_lat stop_lon zone_id stop_url location_type parent_station "
        "stop_timezone wheelchair_boarding level_id platform_code stop_access",
    ),
    "routes": _file(
        "route_id",
        "route_id route_type",
        "agency_id route_short_name route_long_name route_desc route_url route_color route_text_color "
        "route_sort_order continuous_pickup continuous_drop_off network_id cemv_support",
    ),
    "trips": _file(
        "trip_id",
        "route_id service_id trip_id",
        "trip_headsign trip_short_name direction_id block_id shape_id wheelchair_accessible bikes_allowed cars_allowed",
    ),
    "stop_times": _file(
        "trip_id stop_sequence",
        "trip_id stop_sequence",
        "arrival_time departure_time stop_id location_group_id location_id stop_headsign start_pickup_drop_off_window "
        "end_pickup_drop_off_window pickup_type drop_off_type continuous_pickup continuous_drop_off "
        "shape_dist_traveled timepoint pickup_booking_rule_id drop_off_booking_rule_id",
    ),
    "calendar": _file("service_id", f"service_id {WEEKDAYS} start_date end_date"),
    "calendar_dates": _file("service_id date", "service_id date exception_type"),
    "fare_attributes": _file(
        "fare_id",
        "fare_id price currency_type payment_method",
        "transfers agency_id transfer_duration",
    ),
    "fare_rules": _file(
        "*", "fare_id", "route_id origin_id destination_id contains_id"
    ),
    "timeframes": _file("*", "timeframe_group_id service_id", "start_time end_time"),
    "rider_categories": _file(
        "rider_category_id",
        "rider_category_id rider_category_name",
        "is_default_fare_category eligibility_url",
    ),
    "fare_media": _file(
        "fare_media_id", "fare_media_id fare_media_type", "fare_media_name"
    ),
    "fare_products": _file(
        "fare_product_id rider_category_id fare_media_id",
        "fare_product_id amount currency",
        "fare_product_name rider_category_id fare_media_id",
    ),
    "fare_leg_rules": _file(
        f"fare_product_id {_FARE_LEG_COLUMNS}",
        "fare_product_id",
        f"leg_group_id {_FARE_LEG_COLUMNS} rule_priority",
    ),
    "fare_leg_join_rules": _file(
        "*", "from_network_id to_network_id", "from_stop_id to_stop_id"
    ),
    "fare_transfer_rules": _file(
        _FARE_TRANSFER_KEY,
        "fare_transfer_type",
        f"{_FARE_TRANSFER_KEY} duration_limit_type",
    ),
    "areas": _file("area_id", "area_id", "area_name"),
    "stop_areas": _file("*", "area_id stop_id"),
    "networks": _file("network_id", "network_id", "network_name"),
    "route_networks": _file("route_id", "network_id route_id"),
    "shapes": _file(
        "shape_id shape_pt_sequence",
        "shape_id shape_pt_lat shape_pt_lon shape_pt_sequence",
        "shape_dist_traveled",
    ),
    "frequencies": _file(
        "trip_id start_time", "trip_id start_time end_time headway_secs", "exact_times"
    ),
    "transfers": _file(
        _TRANSFER_KEY, "", f"{_TRANSFER_KEY} transfer_type min_transfer_time"
    ),
    "pathways": _file(
        "pathway_id",
        "pathway_id from_stop_id to_stop_id pathway_mode is_bidirectional",
        "length traversal_time stair_count max_slope min_width signposted_as reversed_signposted_as",
    ),
    "levels": _file("level_id", "level_id level_index", "level_name"),
    "location_groups": _file(
        "location_group_id", "location_group_id", "location_group_name"
    ),
    "location_group_stops": _file("*", "location_group_id stop_id"),
    "booking_rules": _file(
        "booking_rule_id",
        "booking_rule_id booking_type",
        "prior_notice_duration_min prior_notice_duration_max prior_notice_last_day prior_notice_last_time "
        "prior_notice_start_day prior_notice_start_time prior_notice_service_id message pickup_message "
        "drop_off_message phone_number info_url booking_url",
    ),
    "translations": _file(
        "table_name field_name language record_id record_sub_id field_value",
        "table_name field_name language translation",
        "record_id record_sub_id field_value",
    ),
    "feed_info": _file(
        "",
        "feed_publisher_name feed_publisher_url feed_lang",
        "default_lang feed_start_date feed_end_date feed_version feed_contact_email feed_contact_url",
    ),
    "attributions": _file(
        "attribution_id",
        "organization_name",
        "attribution_id agency_id route_id trip_id is_producer is_operator is_authority attribution_url "
        "attribution_email attribution_phone",
    ),
}
REQUIRED_FILES = ("agency", "routes", "stop_times", "trips")
ZONES_FILE = "locations.geojson"

# Allowed enum values, keyed by the space-separated columns they apply to.
_ENUM_VALUES = {
    "direction_id exact_times payment_method timepoint": range(2),
    f"{WEEKDAYS} is_authority is_bidirectional is_default_fare_category is_operator is_producer stop_access": range(
        2
    ),
    "bikes_allowed cars_allowed cemv_support wheelchair_accessible wheelchair_boarding": range(
        3
    ),
    "booking_type fare_transfer_type transfers": range(3),
    "continuous_drop_off continuous_pickup drop_off_type duration_limit_type pickup_type": range(
        4
    ),
    "fare_media_type location_type": range(5),
    "transfer_type": range(6),
    "exception_type": (1, 2),
    "pathway_mode": range(1, 8),
    "route_type": (*range(8), 11, 12),
}

# Field types keyed by column name suffix, with minimum and maximum values for bounded numeric types. The first
# match wins, and unmatched columns default to text.
_FIELD_TYPES_BY_SUFFIX = {
    "_sequence _sort_order _priority min_transfer_time transfer_duration": (
        "integer",
        0,
        math.inf,
    ),
    "headway_secs traversal_time duration_limit": ("integer", 1, math.inf),
    "_count _day _duration_min _duration_max": ("integer",),
    "_lat": ("number", -90, 90),
    "_lon": ("number", -180, 180),
    "shape_dist_traveled price length min_width": ("number", 0, math.inf),
    "amount level_index max_slope": ("number",),
    "_time _window": ("time",),
    "date": ("date",),
    "_color": ("color",),
    "currency currency_type": ("currency",),
    "_email": ("email",),
    "_lang language": ("language",),
    "_timezone": ("timezone",),
    "_url": ("url",),
}

# The tables that define each ID. Any other column that ends in the ID name, or is an alias of it, is a foreign key.
_REFERENCED_TABLES = {
    "agency_id": ("agency",),
    "area_id": ("areas",),
    "booking_rule_id": ("booking_rules",),
    "fare_id": ("fare_attributes",),
    "fare_media_id": ("fare_media",),
    "fare_product_id": ("fare_products",),
    "leg_group_id": ("fare_leg_rules",),
    "level_id": ("levels",),
    "location_group_id": ("location_groups",),
    "network_id": ("networks", "routes"),
    "rider_category_id": ("rider_categories",),
    "route_id": ("routes",),
    "service_id": ("calendar", "calendar_dates"),
    "shape_id": ("shapes",),
    "stop_id": ("stops",),
    "timeframe_group_id": ("timeframes",),
    "trip_id": ("trips",),
    "zone_id": ("stops",),
}
_ALIASES = {
    "parent_station": "stop_id",
    "origin_id": "zone_id",
    "destination_id": "zone_id",
    "contains_id": "zone_id",
}


class FieldType(NamedTuple):
    name: str = "text"
    least: float | None = None
    greatest: float | None = None


def get_field_type(column: str) -> FieldType:
    return next(
        (
            FieldType(*type_args)
            for suffixes, type_args in _FIELD_TYPES_BY_SUFFIX.items()
            if column.endswith(tuple(suffixes.split()))
        ),
        FieldType(),
    )


def get_enum_values(column: str) -> list[str] | None:
    return next(
        (
            list(map(str, values))
            for columns, values in _ENUM_VALUES.items()
            if column in columns.split()
        ),
        None,
    )


def iter_field_specs() -> Iterator[dict]:
    """Yield the type, constraints and key metadata for every column of every GTFS file."""
    for table, file_spec in FILE_SPECS.items():
        for column in file_spec.columns:
            field_type = get_field_type(column)
            id_name = next(
                (name for name in _REFERENCED_TABLES if column.endswith(name)),
                _ALIASES.get(column),
            )
            yield {
                "table_name": table,
                "column_name": column,
                "kind": field_type.name,
                "least_value": field_type.least,
                "greatest_value": field_type.greatest,
                "codes": get_enum_values(column),
                "is_required": column in file_spec.required,
                "is_key": [column] == file_spec.key,
                "id_name": id_name,
                "defines": column == id_name and table in _REFERENCED_TABLES[id_name],
            }
