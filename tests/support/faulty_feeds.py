"""Synthetic feeds for the valid timetable in `faulty_timetables`. Each invalid feed has a single defect."""

from tests.support.build import MONDAY, make_download, field, unix_time

NOW = unix_time(make_download(0, 0, MONDAY, b"")["fetched_at"])


def _encode_message(*values: object) -> bytes:
    """Encode the values as protobuf fields numbered from 1. None leaves a field unset; a list is a repeated field."""
    value_lists = (value if isinstance(value, list) else [value] for value in values)
    return b"".join(
        field(number, value)
        for number, field_values in enumerate(value_lists, 1)
        for value in field_values
    )


def _encode_trip(
    trip_id="T",
    start_time=None,
    start_date="20261026",
    relationship=None,
    route=None,
    direction=None,
):
    return _encode_message(
        trip_id, start_time, start_date, relationship, route, direction
    )


def _event(time=NOW, delay=0, uncertainty=None):
    return _encode_message(delay, time, uncertainty)


def _stop(
    stop_id="N", sequence=None, arrival=_event(), departure=None, relationship=None
):
    return _encode_message(sequence, arrival, departure, stop_id, relationship)


def _encode_trip_update(
    *stop_updates, name="T", trip=_encode_trip(), measured=None, deleted=None
):
    return _encode_message(
        name, deleted, _encode_message(trip, list(stop_updates), None, measured)
    )


def _encode_vehicle(position=(48.5, 2.0), vehicle_id="unit", stop=None, name="V"):
    vehicle_position = _encode_message(
        _encode_trip(),
        _encode_message(*position),
        None,
        None,
        NOW,
        None,
        stop,
        _encode_message(vehicle_id),
    )
    return _encode_message(name, None, None, vehicle_position)


def _encode_alert(
    informed=_encode_message("O"), period=None, texts=(_encode_message("Works"),)
):
    text = _encode_message(list(texts))
    return field(1, "A") + field(
        5, field(1, period) + field(5, informed) + field(10, text) + field(11, text)
    )


def _encode_shape(polyline="_p~iF~ps|U_ulLnnqC"):
    return field(1, "H") + field(6, _encode_message("round", polyline))


def _encode_stop_entity(latitude=48.2):
    return field(1, "P") + field(
        7,
        _encode_message(
            "halt",
            None,
            _encode_message(_encode_message("Halt")),
            None,
            None,
            latitude,
            2.1,
        ),
    )


def _encode_detour(
    trips=("T",), day="20261026", start=_encode_message(1), travel_times=(60, 120)
):
    modification = _encode_message(
        start,
        None,
        None,
        [_encode_message(seconds, "halt") for seconds in travel_times],
    )
    return field(1, "D") + field(
        8, _encode_message(_encode_message(list(trips)), None, day, modification)
    )


def encode_feed(*entities, version="2.0", incrementality=0, made=NOW):
    return _encode_message(
        _encode_message(version, incrementality, made), list(entities)
    )


def _feed_with_trip(**overrides):
    return encode_feed(
        _encode_trip_update(
            _stop(),
            trip=_encode_trip(**overrides),
            name=overrides.get("trip_id") or "T",
        )
    )


def _feed_with_stop(**overrides):
    return encode_feed(_encode_trip_update(_stop(**overrides)))


VALID_UPDATE = _encode_trip_update(
    _stop(),
    _stop("Z", 2),
    trip=_encode_trip(route="R", direction=0, start_time="08:00:00"),
)

# Each case is a feed, or a list of consecutively fetched feeds, followed by its expected findings as "rule subject".
CASES = [
    (encode_feed(VALID_UPDATE, _encode_vehicle(), _encode_alert()),),
    ([encode_feed(VALID_UPDATE), encode_feed(VALID_UPDATE)],),
    (encode_feed(_encode_trip_update(trip=_encode_trip(relationship=3))),),
    (_feed_with_trip(trip_id="extra", relationship=1),),
    (_feed_with_stop(stop_id=None, sequence=2),),
    (encode_feed(_encode_message("gone", 1), incrementality=1),),
    # Feed-level checks.
    (encode_feed(VALID_UPDATE)[:-1], "unreadable_feed feed"),
    (encode_feed(), "empty_feed feed"),
    (encode_feed(VALID_UPDATE, version=None), "missing_required_value header.version"),
    (encode_feed(VALID_UPDATE, version="3"), "invalid_value header.version"),
    (
        encode_feed(VALID_UPDATE, incrementality=None),
        "missing_required_value header.incrementality",
    ),
    (encode_feed(VALID_UPDATE, made=None), "missing_required_value header.timestamp"),
    (encode_feed(VALID_UPDATE, made=NOW * 1000), "no_unix_time header.timestamp"),
    (encode_feed(VALID_UPDATE, made=NOW + 600), "made_after_fetch header.timestamp"),
    (encode_feed(VALID_UPDATE, made=NOW - 600), "stale_feed header.timestamp"),
    (
        [encode_feed(VALID_UPDATE), encode_feed(VALID_UPDATE, made=NOW - 1)],
        "older_than_fetch_before header.timestamp",
    ),
    (
        [encode_feed(VALID_UPDATE), encode_feed(_encode_alert())],
        "changed_under_same_time header.timestamp",
    ),
    # Entities.
    (
        encode_feed(VALID_UPDATE, _encode_alert(informed=b"\xff")),
        "malformed_entity entity",
    ),
    (encode_feed(_encode_vehicle(name=None)), "entity_without_id entity"),
    (encode_feed(_encode_message("hollow")), "entity_without_content entity"),
    (
        encode_feed(_encode_alert() + VALID_UPDATE),
        "entity_with_several_contents entity",
    ),
    (
        encode_feed(_encode_trip_update(_stop(), deleted=1)),
        "deletion_in_full_dataset entity",
    ),
    (
        encode_feed(VALID_UPDATE, VALID_UPDATE),
        "repeated_key entity.id",
        "repeated_key trip_update.trip",
    ),
    (
        encode_feed(_encode_vehicle(), _encode_vehicle(name="W")),
        "repeated_key vehicle.vehicle.id",
    ),
    # Trip updates.
    (_feed_with_trip(trip_id=None), "trip_not_identified trip"),
    (_feed_with_trip(start_date="2026-10-26"), "invalid_start_date trip"),
    (_feed_with_trip(start_time="8h"), "invalid_start_time trip"),
    (_feed_with_trip(relationship=4), "unknown_code trip"),
    (
        encode_feed(_encode_trip_update(_stop(), trip=None)),
        "trip_update_without_trip trip_update",
    ),
    (encode_feed(_encode_trip_update()), "trip_update_without_stops trip_update"),
    (
        encode_feed(_encode_trip_update(_stop("Z", 2), _stop("N", 1))),
        "stops_out_of_order trip_update",
    ),
    (
        encode_feed(_encode_trip_update(_stop(), _stop("Z", arrival=_event(NOW - 1)))),
        "times_run_backwards trip_update",
    ),
    (
        encode_feed(_encode_trip_update(_stop(), measured=NOW + 1)),
        "measured_after_header trip_update",
    ),
    (
        encode_feed(_encode_trip_update(_stop(), name="1")),
        "entity_id_is_not_trip_id trip_update",
    ),
    (_feed_with_stop(stop_id=None), "stop_not_identified stop_time_update"),
    (_feed_with_stop(arrival=None), "stop_without_event stop_time_update"),
    (_feed_with_stop(relationship=2), "event_despite_no_data stop_time_update"),
    (_feed_with_stop(arrival=b""), "event_without_time_or_delay stop_time_update"),
    (
        _feed_with_stop(departure=_event(NOW - 1)),
        "departure_before_arrival stop_time_update",
    ),
    (
        _feed_with_stop(arrival=_event(uncertainty=-1)),
        "negative_uncertainty stop_time_update",
    ),
    (_feed_with_stop(arrival=_event(0)), "no_unix_time stop_time_update"),
    (
        _feed_with_stop(arrival=_event(delay=-(2**31))),
        "implausible_delay stop_time_update",
    ),
    # Vehicles and alerts.
    (encode_feed(_encode_vehicle((91.0, 2.0))), "invalid_position vehicle"),
    (encode_feed(_encode_vehicle((48.5, 2.0, 361.0))), "invalid_bearing vehicle"),
    (
        encode_feed(_encode_vehicle((48.5, 2.0, 90.0, None, 300.0))),
        "implausible_speed vehicle",
    ),
    (encode_feed(_encode_vehicle(vehicle_id=None)), "vehicle_without_id vehicle"),
    (encode_feed(_encode_alert(informed=None)), "alert_without_target alert"),
    (
        encode_feed(_encode_alert(informed=_encode_message("O") + field(6, 1))),
        "direction_without_route alert",
    ),
    (encode_feed(_encode_alert(texts=[])), "alert_without_text alert"),
    (
        encode_feed(
            _encode_alert(texts=[_encode_message("Works"), _encode_message("Travaux")])
        ),
        "translation_without_language alert",
    ),
    (encode_feed(_encode_alert(period=b"")), "period_without_bounds alert"),
    (
        encode_feed(_encode_alert(period=_encode_message(NOW, NOW - 1))),
        "period_reversed alert",
    ),
    # Entities that extend the timetable: shapes, stops and detours.
    (encode_feed(_encode_shape(), _encode_stop_entity(), _encode_detour()),),
    (encode_feed(_encode_shape("_p~iF~ps|U")), "incomplete_shape entity"),
    (encode_feed(_encode_stop_entity(None)), "incomplete_stop entity"),
    (encode_feed(_encode_detour(trips=())), "detour_without_trips entity"),
    (encode_feed(_encode_detour(day="Monday")), "detour_without_valid_days entity"),
    (encode_feed(_encode_detour(start=None)), "detour_without_start entity"),
    (encode_feed(_encode_detour(travel_times=(60, 30))), "times_run_backwards entity"),
    # Consistency with the timetable.
    (_feed_with_trip(trip_id="ghost"), "not_in_timetable trip.trip_id"),
    (
        _feed_with_stop(stop_id="ghost"),
        "not_in_timetable stop_time_update.stop_id",
        "unlike_planned_trip stop_time_update",
    ),
    (encode_feed(_encode_vehicle(stop="ghost")), "not_in_timetable vehicle.stop_id"),
    (
        encode_feed(_encode_alert(informed=_encode_message(None, "ghost"))),
        "not_in_timetable informed_entity.route_id",
    ),
    (_feed_with_trip(relationship=1), "added_trip_in_timetable trip.trip_id"),
    (_feed_with_trip(direction=1), "unlike_planned_trip trip.direction_id"),
    (_feed_with_stop(sequence=2), "unlike_planned_trip stop_time_update"),
    (
        _feed_with_trip(start_date="20261027"),
        "trip_does_not_run_that_day trip.start_date",
    ),
    (
        _feed_with_trip(start_date="20261102"),
        "trip_does_not_run_that_day trip.start_date",
    ),
]
