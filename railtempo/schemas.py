"""Explicit schemas for all input tables. Nothing is inferred: ids and timetable times are read as strings."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampNTZType()
BYTES = BinaryType()
BOOLEAN = BooleanType()


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The timetable tables that are loaded, with their columns from the GTFS specification.
GTFS_TABLES = {
    "agency": struct(
        agency_id=TEXT,
        agency_name=TEXT,
        agency_url=TEXT,
        agency_timezone=TEXT,
        agency_lang=TEXT,
    ),
    "calendar_dates": struct(service_id=TEXT, date=DATE, exception_type=INT),
    "feed_info": struct(
        feed_publisher_name=TEXT,
        feed_publisher_url=TEXT,
        feed_lang=TEXT,
        feed_start_date=DATE,
        feed_end_date=DATE,
        feed_version=TEXT,
    ),
    "routes": struct(
        route_id=TEXT,
        agency_id=TEXT,
        route_short_name=TEXT,
        route_long_name=TEXT,
        route_desc=TEXT,
        route_type=INT,
        route_url=TEXT,
        route_color=TEXT,
        route_text_color=TEXT,
    ),
    "stop_times": struct(
        trip_id=TEXT,
        arrival_time=TEXT,
        departure_time=TEXT,
        stop_id=TEXT,
        stop_sequence=INT,
        stop_headsign=TEXT,
        pickup_type=INT,
        drop_off_type=INT,
        shape_dist_traveled=DOUBLE,
    ),
    "stops": struct(
        stop_id=TEXT,
        stop_name=TEXT,
        stop_desc=TEXT,
        stop_lat=DOUBLE,
        stop_lon=DOUBLE,
        zone_id=TEXT,
        stop_url=TEXT,
        location_type=INT,
        parent_station=TEXT,
    ),
    "transfers": struct(
        from_stop_id=TEXT, to_stop_id=TEXT, transfer_type=INT, min_transfer_time=INT
    ),
    "trips": struct(
        route_id=TEXT,
        service_id=TEXT,
        trip_id=TEXT,
        trip_headsign=TEXT,
        direction_id=INT,
        block_id=TEXT,
        shape_id=TEXT,
    ),
}

# The expected primary key of each table, in dependency order: referenced tables come first.
GTFS_KEYS = {
    "feed_info": (),
    "agency": ("agency_id",),
    "routes": ("route_id",),
    "calendar_dates": ("service_id", "date"),
    "stops": ("stop_id",),
    "trips": ("trip_id",),
    "stop_times": ("trip_id", "stop_sequence"),
    "transfers": ("from_stop_id", "to_stop_id"),
}

STOP_UPDATE = struct(
    trip_id=TEXT,
    stop_id=TEXT,
    departure_time=INSTANT,
    departure_delay=LONG,
    arrival_time=INSTANT,
    arrival_delay=LONG,
    recuperation_date=INSTANT,
)
TRIP_UPDATES = struct(STOP_UPDATE, run_date=DATE)

_STOP_EVENT = struct(time=LONG, delay=INT)
FEED_TRIP_UPDATE = struct(
    trip=struct(trip_id=TEXT, start_date=TEXT, schedule_relationship=INT),
    stop_time_update=ArrayType(
        struct(
            stop_id=TEXT,
            arrival=_STOP_EVENT,
            departure=_STOP_EVENT,
            schedule_relationship=INT,
        )
    ),
)
FEED_ENTITIES = struct(
    feed_ts=LONG, id=TEXT, trip_update=FEED_TRIP_UPDATE, run_date=DATE
)

_DOWNLOAD_FIELDS = dict(
    network_id=LONG, run_date=DATE, fetched_at=INSTANT, content=BYTES
)

INPUT_TABLES = {
    **GTFS_TABLES,
    "timetable_archives": struct(archive_id=LONG, **_DOWNLOAD_FIELDS),
    "feed_blobs": struct(blob_id=LONG, **_DOWNLOAD_FIELDS),
    "feed_entities": FEED_ENTITIES,
    "trip_updates": TRIP_UPDATES,
}
