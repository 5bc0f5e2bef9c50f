"""GTFS-realtime message definitions, registered with protobuf at runtime instead of using generated code."""

from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType

from railtempo.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, struct

MessageSchemas = Mapping[str, Mapping[str, tuple[int, str | list[str]]]]

# Maps each message's fields to (field number, type); a type wrapped in a list is a repeated field. Strings are
# declared as bytes so that one invalid character doesn't fail the entire feed.
FULL_MESSAGE_SCHEMAS: MessageSchemas = {
    "Feed": {"header": (1, "Header"), "entity": (2, ["Entity"])},
    "Header": {
        "version": (1, "bytes"),
        "incrementality": (2, "int32"),
        "timestamp": (3, "int64"),
    },
    "Entity": {
        "id": (1, "bytes"),
        "is_deleted": (2, "bool"),
        "trip_update": (3, "TripUpdate"),
        "vehicle": (4, "VehiclePosition"),
        "alert": (5, "Alert"),
        "shape": (6, "Shape"),
        "stop": (7, "Stop"),
        "trip_modifications": (8, "TripModifications"),
    },
    "Identified": {"id": (1, "bytes")},
    "TripUpdate": {
        "trip": (1, "Trip"),
        "stop_time_update": (2, ["StopUpdate"]),
        "timestamp": (4, "int64"),
    },
    "Trip": {
        "trip_id": (1, "bytes"),
        "start_time": (2, "bytes"),
        "start_date": (3, "bytes"),
        "schedule_relationship": (4, "int32"),
        "route_id": (5, "bytes"),
        "direction_id": (6, "int64"),
    },
    "StopUpdate": {
        "stop_sequence": (1, "int64"),
        "arrival": (2, "Event"),
        "departure": (3, "Event"),
        "stop_id": (4, "bytes"),
        "schedule_relationship": (5, "int32"),
    },
    "Event": {"delay": (1, "int32"), "time": (2, "int64"), "uncertainty": (3, "int32")},
    "VehiclePosition": {
        "trip": (1, "Trip"),
        "position": (2, "Position"),
        "current_status": (4, "int32"),
        "timestamp": (5, "int64"),
        "congestion_level": (6, "int32"),
        "stop_id": (7, "bytes"),
        "vehicle": (8, "Identified"),
        "occupancy_status": (9, "int32"),
    },
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "bearing": (3, "float"),
        "speed": (5, "float"),
    },
    "Alert": {
        "active_period": (1, ["Period"]),
        "informed_entity": (5, ["Selector"]),
        "cause": (6, "int32"),
        "effect": (7, "int32"),
        "header_text": (10, "Translated"),
        "description_text": (11, "Translated"),
    },
    "Period": {"start": (1, "int64"), "end": (2, "int64")},
    "Selector": {
        "agency_id": (1, "bytes"),
        "route_id": (2, "bytes"),
        "route_type": (3, "int32"),
        "trip": (4, "Trip"),
        "stop_id": (5, "bytes"),
        "direction_id": (6, "int64"),
    },
    "Translated": {"translation": (1, ["Translation"])},
    "Translation": {"text": (1, "bytes"), "language": (2, "bytes")},
    "Shape": {"id": (1, "bytes"), "encoded_polyline": (2, "bytes")},
    "Stop": {
        "id": (1, "bytes"),
        "stop_name": (3, "Translated"),
        "stop_lat": (6, "float"),
        "stop_lon": (7, "float"),
    },
    "TripModifications": {
        "selected_trips": (1, ["SelectedTrips"]),
        "service_dates": (3, ["bytes"]),
        "modifications": (4, ["Modification"]),
    },
    "SelectedTrips": {"trip_ids": (1, ["bytes"])},
    "Modification": {
        "start_stop_selector": (1, "StopSelector"),
        "replacement_stops": (4, ["ReplacementStop"]),
    },
    "StopSelector": {"stop_sequence": (1, "int64"), "stop_id": (2, "bytes")},
    "ReplacementStop": {"travel_time_to_stop": (1, "int32"), "stop_id": (2, "bytes")},
}

# The subset used for ingestion. Other entity types are skipped, so a corrupt alert can't cause trip updates to be
# dropped. An Envelope is a Feed whose entities are left as raw bytes.
INGEST_MESSAGE_SCHEMAS: MessageSchemas = {
    **{
        name: FULL_MESSAGE_SCHEMAS[name]
        for name in ("Feed", "Header", "TripUpdate", "Trip", "StopUpdate", "Event")
    },
    "Entity": {
        name: FULL_MESSAGE_SCHEMAS["Entity"][name] for name in ("id", "trip_update")
    },
    "Envelope": {"header": (1, "Header"), "entity": (2, ["bytes"])},
}

_SCALAR_TYPES = {
    "bool": BOOLEAN,
    "bytes": TEXT,
    "float": DOUBLE,
    "int32": INT,
    "int64": LONG,
}


def get_message_class(name: str, whole: bool = False) -> type:
    """Return a protobuf message class, registering the descriptors on first use in each process.

    Uses `FULL_MESSAGE_SCHEMAS` if `whole` is set, otherwise `INGEST_MESSAGE_SCHEMAS`.
    """
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "reading feeds needs the protobuf package on the executors"
        ) from error

    package, schemas = (
        ("railtempo.whole", FULL_MESSAGE_SCHEMAS)
        if whole
        else ("railtempo.loaded", INGEST_MESSAGE_SCHEMAS)
    )
    pool = descriptor_pool.Default()
    try:
        pool.FindFileByName(package)
    except KeyError:
        file_proto = descriptor_pb2.FileDescriptorProto(name=package, package=package)
        for message_name, fields in schemas.items():
            message = file_proto.message_type.add(name=message_name)
            for field_name, (number, field_type) in fields.items():
                label, field_type = (
                    ("REPEATED", field_type[0])
                    if isinstance(field_type, list)
                    else ("OPTIONAL", field_type)
                )
                type_kwargs = (
                    {"type_name": f".{package}.{field_type}"}
                    if field_type in schemas
                    else {"type": f"TYPE_{field_type.upper()}"}
                )
                message.field.add(
                    name=field_name,
                    number=number,
                    label=f"LABEL_{label}",
                    **type_kwargs,
                )
        pool.Add(file_proto)
    return message_factory.GetMessageClass(
        pool.FindMessageTypeByName(f"{package}.{name}")
    )


def try_parse(message_class: type, content: bytes) -> object | None:
    """Parse `content` as a protobuf message, returning None if it is malformed."""
    from google.protobuf.message import DecodeError

    try:
        return message_class.FromString(content)
    except DecodeError:
        return None


def as_text(value: bytes) -> str:
    return value.decode(errors="replace")


def as_record(message: object) -> dict:
    """Convert a message's populated fields to nested dictionaries matching its `to_spark_type` schema."""
    record = {}
    for field, value in message.ListFields():
        if field.message_type:
            value = (
                as_record(value)
                if hasattr(value, "ListFields")
                else list(map(as_record, value))
            )
        elif field.type == field.TYPE_BYTES:
            value = (
                as_text(value)
                if isinstance(value, bytes)
                else list(map(as_text, value))
            )
        record[field.name] = value
    return record


def to_spark_type(proto_type: str | list[str]) -> DataType:
    """Return the Spark data type for a message or field type in `FULL_MESSAGE_SCHEMAS`."""
    if isinstance(proto_type, list):
        return ArrayType(to_spark_type(proto_type[0]))
    if proto_type in _SCALAR_TYPES:
        return _SCALAR_TYPES[proto_type]
    return struct(
        **{
            name: to_spark_type(field_type)
            for name, (_, field_type) in FULL_MESSAGE_SCHEMAS[proto_type].items()
        }
    )
