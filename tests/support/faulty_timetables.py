"""A valid synthetic timetable and variants of it. Each invalid variant has a single defect."""

import json

from tests.support.build import make_zip

_SERVICE_DAYS = dict(
    monday=1, tuesday=0, wednesday=0, thursday=0, friday=0, saturday=0, sunday=0
)
_VALIDITY = dict(feed_start_date=20261001, feed_end_date=20261231, feed_version=1)
_PUBLISHER = dict(
    feed_publisher_name="Rail",
    feed_publisher_url="https://rail.example",
    feed_lang="fr",
)


def _make_stop_time(
    trip_id: str, sequence: int, stop_id: str, hour: int, **extra_fields: object
) -> dict:
    times = dict(arrival_time=f"{hour}:00:00", departure_time=f"{hour}:01:00")
    return dict(
        trip_id=trip_id,
        stop_sequence=sequence,
        stop_id=stop_id,
        shape_dist_traveled=sequence,
        **times,
        **extra_fields,
    )


VALID_TABLES = {
    "agency": [
        dict(
            agency_id="O",
            agency_name="Rail",
            agency_url="http://r.example",
            agency_timezone="Europe/Paris",
        )
    ],
    "attributions": [dict(organization_name="Rail", is_producer=1, route_id="R")],
    "booking_rules": [
        dict(booking_rule_id="call", booking_type=1, prior_notice_duration_min=30)
    ],
    "calendar": [
        dict(service_id="S", start_date=20261001, end_date=20261231, **_SERVICE_DAYS)
    ],
    "calendar_dates": [dict(service_id="S", date=20261102, exception_type=2)],
    "fare_attributes": [
        dict(fare_id="F", price=2.5, currency_type="EUR", payment_method=1)
    ],
    "fare_leg_rules": [
        dict(leg_group_id="L", fare_product_id="ticket", network_id="coast")
    ],
    "fare_products": [dict(fare_product_id="ticket", amount=2.5, currency="EUR")],
    "fare_rules": [dict(fare_id="F", origin_id="inner")],
    "fare_transfer_rules": [
        dict(
            from_leg_group_id="L",
            to_leg_group_id="L",
            transfer_count=-1,
            fare_transfer_type=0,
        )
    ],
    "feed_info": [
        dict(**_PUBLISHER, **_VALIDITY, feed_contact_email="data@rail.example")
    ],
    "frequencies": [
        dict(trip_id="T", start_time="8:00:00", end_time="10:00:00", headway_secs=600)
    ],
    "pathways": [
        dict(
            pathway_id="W",
            from_stop_id="E",
            to_stop_id="N",
            pathway_mode=1,
            is_bidirectional=1,
        )
    ],
    "routes": [
        dict(
            route_id="R",
            agency_id="O",
            route_long_name="North - South",
            route_type=2,
            network_id="coast",
        )
    ],
    "shapes": [
        dict(
            shape_id="H",
            shape_pt_lat=48.5,
            shape_pt_lon=2,
            shape_pt_sequence=9,
            shape_dist_traveled=0,
        ),
        dict(
            shape_id="H",
            shape_pt_lat=48,
            shape_pt_lon=2,
            shape_pt_sequence=10,
            shape_dist_traveled=56,
        ),
    ],
    "stop_times": [_make_stop_time("T", 1, "N", 8), _make_stop_time("T", 2, "Z", 9)],
    "stops": [
        dict(stop_id="Z", stop_name="South", stop_lat=48, stop_lon=2, zone_id="inner"),
        dict(
            stop_id="N",
            stop_name="North",
            stop_lat=48.5,
            stop_lon=2,
            parent_station="NS",
        ),
        dict(
            stop_id="E",
            stop_name="Gate",
            stop_lat=48.501,
            stop_lon=2,
            location_type=2,
            parent_station="NS",
        ),
        dict(
            stop_id="NS", stop_name="North", stop_lat=48.5, stop_lon=2, location_type=1
        ),
    ],
    "timeframes": [
        dict(
            timeframe_group_id="peak",
            service_id="S",
            start_time="7:00:00",
            end_time="9:00:00",
        )
    ],
    "transfers": [
        dict(from_stop_id="N", to_stop_id="N", transfer_type=2, min_transfer_time=120)
    ],
    "translations": [
        dict(
            table_name="stops",
            field_name="stop_name",
            language="fr",
            translation="Sud",
            record_id="Z",
        )
    ],
    "trips": [
        dict(
            route_id="R",
            service_id="S",
            trip_id="T",
            direction_id=0,
            block_id="B",
            shape_id="H",
        )
    ],
}


def _to_csv(rows: list[dict]) -> str:
    columns = list(dict.fromkeys(column for row in rows for column in row))
    lines = [
        columns,
        *([str(row.get(column, "")) for column in columns] for row in rows),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def archive(**files: list[dict] | str | bytes | None) -> bytes:
    """Zip the valid timetable, overriding the given files with rows or raw content. None omits a file."""
    files = {
        name: rows
        for name, rows in {**VALID_TABLES, **files}.items()
        if rows is not None
    }
    contents = {
        name: _to_csv(rows) if isinstance(rows, list) else rows
        for name, rows in files.items()
    }
    return make_zip(
        {
            name if "." in name else f"{name}.txt": content
            for name, content in contents.items()
        }
    )


def _archive_with_modified_row(
    table: str, place: int = 0, **overrides: object
) -> bytes:
    return archive(
        **{
            table: [
                {**row, **overrides} if index == place else row
                for index, row in enumerate(VALID_TABLES[table])
            ]
        }
    )


def _copied(table: str, place: int = 0, **overrides: object) -> bytes:
    return archive(
        **{table: [*VALID_TABLES[table], {**VALID_TABLES[table][place], **overrides}]}
    )


def _archive_with_second_trip(*stop_times: dict) -> bytes:
    trips = [*VALID_TABLES["trips"], {**VALID_TABLES["trips"][0], "trip_id": "U"}]
    return archive(trips=trips, stop_times=[*VALID_TABLES["stop_times"], *stop_times])


def _make_zone(
    zone_id: str | None = "Y", kind: str = "Polygon", last: tuple = (2, 48)
) -> dict:
    rings = [[(2, 48), (3, 48), (3, 49.5), last]]
    geometry = {
        "type": kind,
        "coordinates": [rings] if kind == "MultiPolygon" else rings,
    }
    return {"type": "Feature", "id": zone_id, "properties": {}, "geometry": geometry}


def _make_polygon_zone(*vertices: tuple[float, float]) -> dict:
    return _make_zone() | {
        "geometry": {"type": "Polygon", "coordinates": [[*vertices, vertices[0]]]}
    }


def _archive_with_zones(*zones: dict, **files: list[dict]) -> bytes:
    collection = json.dumps({"type": "FeatureCollection", "features": zones}, indent=1)
    return archive(**{"locations.geojson": collection}, **files)


_ZIGZAG_POINTS = [(2 + index % 2 / 10, 48 + index / 1000) for index in range(600)]
_UNTIMED = dict(arrival_time="", departure_time="")
_WINDOW = dict(
    start_pickup_drop_off_window="7:00:00", end_pickup_drop_off_window="8:00:00"
)
_ON_DEMAND = dict(pickup_type=2, drop_off_type=2)
_ZONE_STOP_TIMES = [
    dict(trip_id="T", stop_sequence=0, location_id="Y", **_WINDOW, **_ON_DEMAND),
    *VALID_TABLES["stop_times"],
]

# Each case is an archive followed by its expected findings as "rule subject".
CASES = [
    (archive(),),
    (archive(calendar_dates=None, transfers=None, pathways=None),),
    (_archive_with_modified_row("stop_times", **_UNTIMED, **_WINDOW, **_ON_DEMAND),),
    (_archive_with_modified_row("stops", stop_name='"South, ""old"" hall"'),),
    (
        _archive_with_second_trip(
            _make_stop_time("U", 1, "Z", 9), _make_stop_time("U", 2, "N", 10)
        ),
    ),
    # Archive structure and CSV format.
    (archive()[:-9], "unreadable_archive archive"),
    (
        archive(agency=None),
        "missing_required_file agency",
        "dangling_id routes.agency_id",
    ),
    (archive(feed_info=None), "missing_recommended_file feed_info"),
    (archive(notes="hello"), "unknown_file archive"),
    (archive(**{"sub/areas": "area_id\nA\n"}), "file_in_subfolder archive"),
    (archive(areas=""), "missing_header areas"),
    (archive(areas="area_id\n"), "empty_table areas"),
    (archive(areas="area_name\nCoast\n"), "missing_required_column areas.area_id"),
    (archive(areas="area_id,area_id\nA,\n"), "repeated_column areas.area_id"),
    (archive(areas="area_id,\nA,\n"), "column_without_name areas."),
    (archive(areas="area_id,size\nA,1\n"), "unknown_column areas.size"),
    (archive(areas=b"area_id,area_name\nA,C\xf4te\n"), "invalid_encoding areas"),
    (archive(areas="area_id\nA,surplus\n"), "wrong_number_of_values areas"),
    (archive(areas='area_id\nA"B\n'), "stray_quote areas"),
    (_copied("calendar_dates"), "repeated_key calendar_dates"),
    # Field-level and ID checks.
    (
        _archive_with_modified_row("agency", agency_name=""),
        "missing_required_value agency.agency_name",
    ),
    (
        _archive_with_modified_row("agency", agency_timezone="Paris"),
        "invalid_value agency.agency_timezone",
    ),
    (
        _archive_with_modified_row("agency", agency_url="rail.example"),
        "invalid_value agency.agency_url",
    ),
    (
        _archive_with_modified_row("calendar_dates", date=20260230),
        "invalid_value calendar_dates.date",
    ),
    (
        _archive_with_modified_row("fare_products", currency="euro"),
        "invalid_value fare_products.currency",
    ),
    (
        _archive_with_modified_row("frequencies", end_time="10:60:00"),
        "invalid_value frequencies.end_time",
    ),
    (
        _archive_with_modified_row("frequencies", headway_secs=0),
        "out_of_range frequencies.headway_secs",
    ),
    (_archive_with_modified_row("stops", stop_lat=98.5), "out_of_range stops.stop_lat"),
    (
        _archive_with_modified_row("routes", route_type=9),
        "unknown_code routes.route_type",
    ),
    (
        _archive_with_modified_row("stops", 3, location_type="one"),
        "unknown_code stops.location_type",
    ),
    (
        _archive_with_modified_row("stops", stop_name="South\tside"),
        "control_character stops.stop_name",
    ),
    (
        _archive_with_modified_row("stops", stop_name="<b>South</b>"),
        "markup_in_value stops.stop_name",
    ),
    (
        _archive_with_modified_row("stops", stop_name="South "),
        "surrounding_spaces stops.stop_name",
    ),
    (
        _archive_with_modified_row("stops", stop_name="SOUTH"),
        "name_in_capitals stops.stop_name",
    ),
    (archive(areas="area_id\nCôte\n"), "id_not_ascii areas.area_id"),
    (_copied("trips"), "repeated_key trips.trip_id"),
    (
        _archive_with_modified_row("timeframes", service_id="other"),
        "dangling_id timeframes.service_id",
    ),
    (
        _archive_with_modified_row("fare_rules", origin_id="outer"),
        "dangling_id fare_rules.origin_id",
    ),
    (
        _archive_with_modified_row("trips", route_id="other"),
        "dangling_id trips.route_id",
        "unused_id routes.route_id",
    ),
    # Cross-field checks within a row.
    (_archive_with_modified_row("stops", stop_name=""), "stop_without_name stops"),
    (_archive_with_modified_row("stops", stop_lon=""), "stop_without_position stops"),
    (
        _archive_with_modified_row("stops", 3, parent_station="NS"),
        "station_with_parent stops",
    ),
    (
        _archive_with_modified_row("stops", 2, parent_station=""),
        "location_without_parent stops",
    ),
    (_archive_with_modified_row("stops", stop_access=1), "forbidden_stop_access stops"),
    (
        _archive_with_modified_row("stops", 2, stop_lat=0, stop_lon=0),
        "position_near_origin stops",
        "far_from_parent stops",
    ),
    (
        _archive_with_modified_row("stops", stop_lat=89.5),
        "position_near_pole stops",
        "implausible_speed stop_times",
        "stop_far_from_shape shapes",
    ),
    (
        _archive_with_modified_row("stops", stop_desc="south"),
        "description_repeats_name stops",
    ),
    (
        _archive_with_modified_row("routes", route_long_name=""),
        "route_without_name routes",
    ),
    (
        _archive_with_modified_row("routes", route_short_name="The coast express"),
        "short_name_too_long routes",
    ),
    (
        _archive_with_modified_row("routes", route_short_name="North"),
        "long_name_repeats_short_name routes",
    ),
    (
        _archive_with_modified_row(
            "routes", route_color="FFFF00", route_text_color="ffffff"
        ),
        "low_color_contrast routes",
    ),
    (
        _archive_with_modified_row("stop_times", 1, stop_id=""),
        "call_without_place stop_times",
        "stop_without_calls stops",
    ),
    (
        _archive_with_modified_row("stop_times", location_id="Y"),
        "call_with_several_places stop_times",
        "zone_without_window stop_times",
    ),
    (
        _archive_with_modified_row("stop_times", arrival_time=""),
        "only_one_time stop_times",
    ),
    (
        _archive_with_modified_row("stop_times", **_UNTIMED, timepoint=1),
        "timepoint_without_times stop_times",
        "trip_end_without_time trips",
    ),
    (
        _archive_with_modified_row("stop_times", departure_time="07:59:00"),
        "departure_before_arrival stop_times",
    ),
    (
        _archive_with_modified_row("stop_times", **_WINDOW, **_ON_DEMAND),
        "window_with_times stop_times",
    ),
    (
        _archive_with_modified_row("stop_times", **_WINDOW, **_UNTIMED),
        "window_with_regular_service stop_times",
    ),
    (
        _archive_with_modified_row("calendar", start_date=20270101),
        "period_reversed calendar",
    ),
    (
        _archive_with_modified_row("timeframes", end_time="25:00:00"),
        "time_after_midnight timeframes",
    ),
    (
        _archive_with_modified_row("transfers", to_stop_id=""),
        "transfer_without_stops transfers",
    ),
    (
        _archive_with_modified_row("transfers", transfer_type=4),
        "transfer_without_trips transfers",
    ),
    (
        _archive_with_modified_row("transfers", min_transfer_time=""),
        "transfer_without_time transfers",
    ),
    (
        _archive_with_modified_row("pathways", pathway_mode=7),
        "two_way_exit_gate pathways",
    ),
    (
        _archive_with_modified_row("pathways", to_stop_id="E"),
        "pathway_to_itself pathways",
        "platform_out_of_reach pathways",
    ),
    (
        _archive_with_modified_row("fare_transfer_rules", duration_limit=60),
        "incomplete_duration_limit fare_transfer_rules",
    ),
    (
        _archive_with_modified_row("fare_transfer_rules", transfer_count=""),
        "misplaced_transfer_count fare_transfer_rules",
    ),
    (
        _archive_with_modified_row("fare_transfer_rules", transfer_count=0),
        "invalid_transfer_count fare_transfer_rules",
    ),
    (
        _archive_with_modified_row("booking_rules", booking_type=0),
        "notice_unlike_booking_type booking_rules",
    ),
    (
        _archive_with_modified_row("booking_rules", prior_notice_start_day=3),
        "incomplete_notice booking_rules",
    ),
    (
        _archive_with_modified_row("translations", field_value="South"),
        "unclear_translation_target translations",
    ),
    (
        _archive_with_modified_row("feed_info", feed_end_date=20261025),
        "validity_expired feed_info",
    ),
    (
        _archive_with_modified_row("feed_info", feed_end_date=20261101),
        "validity_ends_soon feed_info",
    ),
    (
        _archive_with_modified_row("feed_info", feed_version=""),
        "no_validity_or_version feed_info",
    ),
    (
        _archive_with_modified_row("feed_info", feed_contact_email=""),
        "no_contact feed_info",
    ),
    (
        _archive_with_modified_row("attributions", trip_id="T"),
        "attribution_with_several_targets attributions",
    ),
    (
        _archive_with_modified_row("attributions", is_producer=0),
        "attribution_without_role attributions",
    ),
    # Cross-row checks.
    (_copied("stop_times"), "repeated_key stop_times"),
    (
        _archive_with_modified_row("stop_times", 1, arrival_time="07:00:00"),
        "times_run_backwards stop_times",
    ),
    (
        _archive_with_modified_row("stop_times", 1, shape_dist_traveled=1),
        "distance_does_not_grow stop_times",
    ),
    (
        _archive_with_modified_row("shapes", shape_dist_traveled=57),
        "distance_does_not_grow shapes",
    ),
    (archive(shapes=VALID_TABLES["shapes"][:1]), "shape_with_one_point shapes"),
    (
        _archive_with_second_trip(
            _make_stop_time("U", 1, "Z", 10), _make_stop_time("U", 2, "NS", 11)
        ),
        "call_at_no_platform stop_times",
    ),
    (_archive_with_second_trip(), "trip_with_too_few_calls trips"),
    (
        _archive_with_second_trip(
            _make_stop_time("U", 1, "Z", 8), _make_stop_time("U", 2, "N", 10)
        ),
        "periods_overlap trips.block_id",
    ),
    (_copied("frequencies", start_time="9:59:59"), "periods_overlap frequencies"),
    (_copied("timeframes", start_time="8:00:00"), "periods_overlap timeframes"),
    (
        _copied("agency", agency_id="P", agency_timezone="UTC"),
        "time_zones_differ agency.agency_timezone",
        "missing_required_value fare_attributes.agency_id",
    ),
    (_copied("feed_info"), "more_than_one_row feed_info"),
    (
        _copied("routes", route_id="twin"),
        "repeated_route_name routes",
        "unused_id routes.route_id",
    ),
    (
        _archive_with_modified_row("stops", 2, parent_station="N"),
        "wrong_kind_of_parent stops",
    ),
    (_copied("stops", 3, stop_id="empty"), "station_without_stops stops"),
    (
        _archive_with_modified_row("transfers", to_stop_id="E"),
        "wrong_kind_of_stop transfers",
    ),
    (
        _archive_with_modified_row("transfers", to_stop_id="Z"),
        "transfer_too_far transfers",
    ),
    (
        _archive_with_modified_row("pathways", to_stop_id="NS"),
        "wrong_kind_of_stop pathways",
        "platform_out_of_reach pathways",
    ),
    (_archive_with_modified_row("calendar", monday=0), "service_never_runs calendar"),
    (
        _archive_with_modified_row("calendar", end_date=20261025),
        "service_expired calendar",
        "all_service_ends_soon calendar",
    ),
    (_archive_with_modified_row("translations", record_id="", field_value="South"),),
    (
        _archive_with_modified_row("translations", record_id="ghost"),
        "translation_of_nothing translations",
    ),
    (
        _archive_with_modified_row("translations", field_name="stop_size"),
        "translation_of_unknown_field translations",
    ),
    # Geospatial checks.
    (_archive_with_modified_row("stops", stop_lat=48.1, stop_lon=2.0013),),
    (
        _archive_with_modified_row("stops", stop_lat=48.1, stop_lon=2.0014),
        "stop_far_from_shape shapes",
    ),
    (
        _archive_with_modified_row("pathways", is_bidirectional=0),
        "platform_out_of_reach pathways",
    ),
    (
        _archive_with_zones(
            _make_zone(), _make_zone("X", "MultiPolygon"), stop_times=_ZONE_STOP_TIMES
        ),
    ),
    (
        archive(**{"locations.geojson": '{"type": '}),
        "malformed_zones locations.geojson",
    ),
    (_archive_with_zones(_make_zone(None)), "zone_without_id locations.geojson"),
    (
        _archive_with_zones(_make_zone(kind="MultiLineString")),
        "zone_without_area locations.geojson",
    ),
    (_archive_with_zones(_make_zone(last=(2, 49))), "invalid_ring locations.geojson"),
    (
        _archive_with_zones(_make_polygon_zone((2, 48), (3, 49), (3, 48), (2, 49))),
        "ring_crosses_itself locations.geojson",
    ),
    (_archive_with_zones(_make_polygon_zone(*_ZIGZAG_POINTS, (1, 49), (1, 48))),),
    (
        _archive_with_zones(
            _make_polygon_zone(*_ZIGZAG_POINTS, (2.05, 49), (2.05, 47))
        ),
        "ring_crosses_itself locations.geojson",
    ),
    (
        _archive_with_zones(_make_polygon_zone((2, 48), (3, 49), (3,), (2, 49))),
        "invalid_ring locations.geojson",
    ),
    (_archive_with_zones(_make_zone(), _make_zone()), "repeated_key locations.geojson"),
    (_archive_with_zones(_make_zone("Z")), "id_shared_with_zone stops.stop_id"),
    (
        _archive_with_zones(_make_zone("X"), stop_times=_ZONE_STOP_TIMES),
        "dangling_id stop_times.location_id",
    ),
]
