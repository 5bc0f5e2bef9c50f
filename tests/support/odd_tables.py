"""Generate a small, synthetic, deliberately corrupted version of every input table.

Values come from low-cardinality domains and coarse intervals, so nulls, duplicates, ties and boundary values are
common. The date range spans a daylight saving time transition.
"""

import csv
import io
import random
import unicodedata
from datetime import date, datetime, time, timedelta

from railtempo.schemas import GTFS_TABLES
from tests.support.build import (
    EPOCH,
    make_download,
    entity,
    field,
    header,
    encode_stop_update,
    unix_time,
    make_zip,
)

DAYS = [
    date(2026, 10, 12) + timedelta(days=offset) for offset in range(16) if offset != 5
]
TRIPS = [f"T{number}" for number in range(12)] + ["007", "É1", "\U0001f686", "～"]
UNKNOWN_TRIPS = ["t1", "T2 ", "é1", "ghost", ""]
ROUTES = ["R0", "R1", "R2", "R3", "01", "1"]
STATIONS = [f"S{number}" for number in range(9)]
PLATFORMS = [f"P{number}" for number in range(10)]
DELAYS = [-60, 0, 0, 0, 60, 61, 299, 300, 301, 301, 600, 899, 900, 1800]
EXTREME_DELAYS = [-86400, -21601, -21600, 21600, 21601, 86400]
SPELLINGS = ["Évry", "EVRY", unicodedata.normalize("NFD", "Évry")]
PLACE_NAMES = [*SPELLINGS, "St-Lô", "st  lo.", "Cœur", "Coeur", "?!", " Nîmes 2"]
BAD_TIMES = [
    None,
    "",
    "8:5:00",
    "08:60:00",
    "100:00:00",
    " 08:00:00",
    "08:00:00\n",
    "٠٨:00:00",
    "-1:00:00",
]
BAD_NUMBERS = [
    "+1",
    " 1",
    "1.5",
    "1.",
    ".5",
    "1e3",
    "NaN",
    str(2**31),
    str(2**63),
    "-0",
    "007",
    "-",
    "１",
]
BAD_DATES = ["20260230", "2026-10-12", "2026101", "00000101", "20240229", "202610120"]
BAD_TEXTS = ['a "b", c', '"', '""', ",", " ", "back\\", "null", "#1"]


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else value


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    rng.shuffle(rows)
    return rows


def _format_time(rng: random.Random, seconds: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(BAD_TIMES)
    return f"{seconds // 3600:0{rng.choice([1, 2])}}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def _generate_itineraries(rng: random.Random) -> dict[str, list[tuple[str, int]]]:
    """Return (stop ID, scheduled time in seconds) pairs per trip. T4 duplicates T3, and T9 shares no stops with other trips."""
    itineraries = {}
    for trip in TRIPS:
        seconds, itineraries[trip] = rng.choice([1, 6, 6, 7, 7, 8, 23]) * 3600, []
        for stop in ["P0"] * rng.randrange(2) + rng.choices(
            PLATFORMS + ["S1", "nowhere"], k=rng.randint(1, 6)
        ):
            seconds += rng.choice([0, 900, 900, 1800, 1800, -900])
            itineraries[trip].append((stop, abs(seconds)))
    itineraries["T4"], itineraries["T9"] = itineraries["T3"], [
        ("island A", 30000),
        ("island B", 30900),
    ]
    return itineraries


def _generate_timetable(rng: random.Random, itineraries: dict) -> dict[str, list[dict]]:
    def choose_or_null(values: list, null_rate: float = 0.06) -> object:
        return _maybe_null(rng, rng.choice(values), null_rate)

    def generate_long_name() -> str | None:
        parts = rng.choices(PLACE_NAMES + [""], k=rng.choice([1, 2, 2, 2, 3]))
        return _maybe_null(
            rng, rng.choice([" - ", " - ", " - ", " – ", "-"]).join(parts), 0.12
        )

    def generate_coordinates() -> dict:
        lat, lon = rng.choice(
            [
                (48.0, 2.0),
                (48.0, 2.0),
                (0.0, 179.994),
                (0.0, -180.0),
                (89.994, 0.0),
                (91.0, 2.0),
            ]
        )
        return {
            "stop_lat": choose_or_null([lat, lat + 0.006]),
            "stop_lon": choose_or_null([lon, lon + 0.006, float("nan")]),
        }

    services = ["A", "B", "C"]
    agencies = ["AG1", "AG2", "AG3"]
    tables = {
        "agency": [
            {
                "agency_id": choose_or_null(agencies),
                "agency_name": choose_or_null(["Nord", "Sud"], 0.3),
            }
            for _ in range(5)
        ],
        "feed_info": [
            {"feed_start_date": DAYS[2], "feed_end_date": None},
            {"feed_start_date": DAYS[4], "feed_end_date": DAYS[-1] + timedelta(days=2)},
        ],
        "routes": [
            {
                "route_id": _maybe_null(rng, route),
                "agency_id": choose_or_null(agencies + ["gone"], 0.2),
                "route_short_name": choose_or_null(["K", "k"], 0.3),
                "route_long_name": generate_long_name(),
                "route_type": 2,
            }
            for route in ROUTES + rng.choices(ROUTES + ["unused"], k=8)
        ],
        "trips": [
            {
                "trip_id": _maybe_null(rng, trip, 0.03),
                "route_id": choose_or_null(ROUTES + ["gone"], 0.1),
                "service_id": choose_or_null(services + services + ["gone"]),
                "direction_id": choose_or_null([0, 1], 0.2),
            }
            for trip in TRIPS + rng.choices(TRIPS, k=8)
        ],
        "calendar_dates": [
            {
                "service_id": _maybe_null(rng, service),
                "date": _maybe_null(rng, day),
                "exception_type": choose_or_null([1] * 9 + [2, 0]),
            }
            for service in services
            for day in DAYS + rng.choices(DAYS, k=6)
        ],
        "stops": [
            {
                "stop_id": _maybe_null(rng, stop),
                "stop_name": choose_or_null(PLACE_NAMES),
                "location_type": 1,
                **generate_coordinates(),
            }
            for stop in STATIONS + rng.choices(STATIONS, k=8)
        ]
        + [
            {
                "stop_id": stop,
                "parent_station": choose_or_null(STATIONS + ["gone"], 0.2),
                "location_type": choose_or_null([0]),
                **generate_coordinates(),
            }
            for stop in PLATFORMS + rng.choices(PLATFORMS, k=4)
        ],
        "transfers": [
            {
                "from_stop_id": choose_or_null(PLATFORMS + ["P0"] * 3),
                "to_stop_id": choose_or_null(PLATFORMS + ["P0", "P0", "gone"]),
                "transfer_type": choose_or_null([0, 1, 2, 2, 2, 3]),
                "min_transfer_time": choose_or_null([-900, 0, 300, 900, 3600], 0.2),
            }
            for _ in range(45)
        ],
        "stop_times": [
            {
                "trip_id": _maybe_null(rng, trip, 0.03),
                "stop_id": _maybe_null(rng, stop, 0.03),
                "stop_sequence": choose_or_null(
                    [2 * index] * 6 + [2 * index - 2], 0.04
                ),
                "arrival_time": _format_time(rng, seconds),
                "departure_time": _format_time(
                    rng, abs(seconds + rng.choice([0, 0, 60, -60]))
                ),
                "pickup_type": choose_or_null([0, 0, 0, 0, 2, 1], 0.3),
                "drop_off_type": choose_or_null([0, 0, 0, 0, 3, 1], 0.3),
                "shape_dist_traveled": choose_or_null([1.5]),
            }
            for trip, stop_times in [
                *itineraries.items(),
                ("unlisted", itineraries["T0"]),
            ]
            for index, (stop, seconds) in enumerate(stop_times)
        ],
    }
    return {name: _with_duplicates(rng, rows) for name, rows in tables.items()}


def _generate_trip_updates(rng: random.Random, itineraries: dict) -> list[dict]:
    rows = []
    for day in DAYS:
        day_start = datetime.combine(day, time()) - timedelta(
            hours=1 if day >= date(2026, 10, 25) else 2
        )
        for trip in rng.sample(TRIPS + UNKNOWN_TRIPS, 17):
            stop_times = itineraries.get(trip) or itineraries[rng.choice(TRIPS)]
            typical_delay = rng.choice([0, 0, 0, 600]) if trip != "T0" else 600
            for _ in range(rng.randint(1, 4)):
                half_hours = rng.choice([-8, -3, -1, 0, 1, 2, 3, 4, 12, 13])
                snapshot_time = day_start + timedelta(
                    seconds=stop_times[0][1] + 1800 * half_hours
                )
                snapshot_time = EPOCH if rng.random() < 0.04 else snapshot_time
                for stop, seconds in stop_times:
                    row = {
                        "trip_id": trip,
                        "stop_id": "" if rng.random() < 0.03 else stop,
                    }
                    for event in ("arrival", "departure"):
                        delay = rng.choice(
                            EXTREME_DELAYS
                            if rng.random() < 0.02
                            else DELAYS + [typical_delay] * 14
                        )
                        time_offset = rng.choice([0] * 14 + [60, 61, -900, 43200])
                        row[f"{event}_time"] = _maybe_null(
                            rng,
                            day_start
                            + timedelta(seconds=seconds + delay + time_offset),
                            0.12,
                        )
                        row[f"{event}_delay"] = delay
                    run_date = day if rng.random() < 0.96 else rng.choice(DAYS)
                    rows.append(
                        {
                            **row,
                            "recuperation_date": snapshot_time,
                            "run_date": run_date,
                        }
                    )
    return _with_duplicates(rng, rows)


def _generate_feed_entities(rng: random.Random) -> list[dict]:
    def generate_event() -> dict | None:
        timestamp = _maybe_null(rng, rng.choice([0, 1792890000, 1774747800]), 0.2)
        values = {"time": timestamp, "delay": _maybe_null(rng, rng.choice(DELAYS), 0.2)}
        return _maybe_null(rng, values, 0.2)

    def generate_stop_update() -> dict:
        relationship = rng.choice([None, 0, 0, 1])
        stop_id = _maybe_null(rng, rng.choice(PLATFORMS))
        return {
            "stop_id": stop_id,
            "arrival": generate_event(),
            "departure": generate_event(),
            "schedule_relationship": relationship,
        }

    def generate_trip_update() -> dict:
        start_date = rng.choice([None, "20261012", ""])
        relationship = rng.choice([None, 0, 1, 3])
        trip = {
            "trip_id": "T0",
            "start_date": start_date,
            "schedule_relationship": relationship,
        }
        stop_updates = [generate_stop_update() for _ in range(rng.randrange(4))]
        return {
            "trip": _maybe_null(rng, trip, 0.1),
            "stop_time_update": _maybe_null(rng, stop_updates, 0.1),
        }

    rows = [
        {
            "feed_ts": rng.choice([0, 1792890000, 1792893600, 1792897200]),
            "id": rng.choice(TRIPS + UNKNOWN_TRIPS),
            "trip_update": _maybe_null(rng, generate_trip_update(), 0.1),
            "run_date": rng.choice(DAYS[:2]),
        }
        for _ in range(200)
    ]
    return _with_duplicates(rng, rows)


def _generate_csv_member(
    rng: random.Random, table: str, rows: list[dict], corruption_rate: float
) -> bytes:
    def format_cell(row: dict, column: str) -> str:
        value = row.get(column)
        if rng.random() < corruption_rate:
            return rng.choice(
                BAD_DATES if "date" in column else BAD_NUMBERS + BAD_TEXTS
            )
        return (
            value.strftime("%Y%m%d")
            if isinstance(value, date)
            else "" if value is None else str(value).strip("\n")
        )

    columns = [
        name for name in GTFS_TABLES[table].names if rng.random() > corruption_rate
    ] + ["extra"]
    columns += rng.choices(columns, k=rng.randrange(2))
    rng.shuffle(columns)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(columns)
    for row in rows if rng.random() > 0.08 else []:
        cells = [format_cell(row, column) for column in columns] + ["surplus"]
        writer.writerow(
            cells[: rng.randint(1, len(cells))]
            if rng.random() < corruption_rate
            else cells[:-1]
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return (
        rng.choice(["", "﻿"])
        + buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    ).encode()


def _generate_archive(rng: random.Random, timetable: dict) -> bytes:
    folder = rng.choice(["", "export/"])
    is_clean = rng.random() < 0.7
    members = {
        "docs/": b"",
        "Trips.TXT": b"note\n1\n",
        "a/shapes.txt": b"\xff\xfe\x00",
        "routes.txt.bak": b"",
    }
    members = dict(rng.sample(sorted(members.items()), 2))
    for table, rows in timetable.items():
        if rng.random() > 0.1:
            rows = [row for row in rows if rng.random() > 0.03]
            members[f"{folder}{table}.txt"] = _generate_csv_member(
                rng, table, rows, 0.0 if is_clean else 0.05
            )
    return make_zip(members)


def _generate_blob(rng: random.Random, day: date) -> bytes:
    noon = unix_time(datetime.combine(day, time(12)))

    def generate_event() -> tuple | None:
        values = rng.choice([None, 0, noon, noon + 600, noon + 600]), rng.choice(
            [None, *DELAYS]
        )
        return _maybe_null(rng, values, 0.2)

    def generate_stop_updates() -> list[bytes]:
        return [
            encode_stop_update(
                _maybe_null(rng, rng.choice(PLATFORMS)),
                generate_event(),
                generate_event(),
            )
            for _ in range(rng.randrange(4))
        ]

    trips = rng.choices(TRIPS + UNKNOWN_TRIPS, k=rng.choice([0, 9, 14]))
    parts = [entity(_maybe_null(rng, trip), *generate_stop_updates()) for trip in trips]
    parts += [header(rng.choice([noon, noon, 0, None]))]
    parts += [field(2, field(1, "alert") + field(5, b"\x08\x01")), field(9, 1)]
    rng.shuffle(parts)
    return b"".join(parts)


def _generate_downloads(
    rng: random.Random, generate_content: object, first_day: date
) -> list[dict]:
    """Generate up to three downloads per network and day, with shuffled IDs. Some payloads are truncated or invalid."""
    fetches = []
    for day in [first_day, *DAYS[-5:], DAYS[-1] + timedelta(days=2)]:
        for network in (1, 2, 3):
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                content = generate_content(network, day)
                bad_payloads = [
                    b"",
                    b"<html>busy</html>",
                    content[:-3],
                    fetches[-1][2] if fetches else b"",
                ]
                content = rng.choice(bad_payloads) if rng.random() < 0.25 else content
                fetches.append((network, day, content, rng.randrange(2)))
    rng.shuffle(fetches)
    return [
        make_download(download_id, *fetch) for download_id, fetch in enumerate(fetches)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    itineraries = _generate_itineraries(rng)
    timetable = _generate_timetable(rng, itineraries)
    timetables_by_network = {
        1: timetable,
        2: _generate_timetable(rng, itineraries),
        3: _generate_timetable(rng, _generate_itineraries(rng)),
    }
    out_of_range_date = date(2026, 8, 3)
    return {
        **timetable,
        "trip_updates": _generate_trip_updates(rng, itineraries),
        "feed_entities": _generate_feed_entities(rng),
        "timetable_archives": _generate_downloads(
            rng,
            lambda network, _: _generate_archive(rng, timetables_by_network[network]),
            out_of_range_date,
        ),
        "feed_blobs": _generate_downloads(
            rng, lambda _, day: _generate_blob(rng, day), out_of_range_date
        ),
    }
