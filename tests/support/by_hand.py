"""Shorthand row builders for small test cases with hand-computed expected results."""

from datetime import date, datetime, time, timedelta

from tests.support.build import MONDAY, update


def at(time_str: str, day: date = MONDAY) -> datetime:
    """Return a naive UTC timestamp. On the test dates, UTC is one hour behind the timetable's local time."""
    return datetime.combine(day, time.fromisoformat(time_str))


def later(days: int) -> date:
    return MONDAY + timedelta(days=days)


def arrives(
    trip: str,
    stop: str,
    time_str: str | None,
    delay: int = 0,
    seen: str = "12:00",
    day: date = MONDAY,
) -> dict:
    return update(
        trip,
        stop,
        day,
        time_str and at(time_str, day),
        delay,
        recuperation_date=at(seen, day),
    )


def leaves(row: dict, time_str: str, delay: int = 0) -> dict:
    """Return a copy of a trip update row with the departure time and delay set."""
    return {
        **row,
        "departure_time": at(time_str, row["run_date"]),
        "departure_delay": delay,
    }


def departs(trip: str, stop: str, time_str: str, delay: int = 0) -> dict:
    return leaves(arrives(trip, stop, None), time_str, delay)


def calls(**schedules: str) -> list[dict]:
    """Build stop time rows from per-trip schedules such as `A 08:00, B 08:30`. A stop's time is optional."""
    rows = []
    for trip, schedule in schedules.items():
        for stop_sequence, entry in enumerate(schedule.split(", ")):
            stop, _, time_str = entry.partition(" ")
            times = dict.fromkeys(
                ["arrival_time", "departure_time"],
                f"{time_str}:00" if time_str else None,
            )
            rows.append(
                {
                    "trip_id": trip,
                    "stop_id": stop,
                    "stop_sequence": stop_sequence,
                    **times,
                }
            )
    return rows


def make_trips(**routes: str | None) -> list[dict]:
    """Build trip rows for service `S` from a mapping of trip ID to route ID."""
    return [
        {"trip_id": trip, "route_id": route, "service_id": "S"}
        for trip, route in routes.items()
    ]


def named(**route_names: str | None) -> list[dict]:
    return [
        {"route_id": route, "route_long_name": name, "agency_id": "O"}
        for route, name in route_names.items()
    ]


def planned(*days: date, **schedules: str) -> dict[str, list[dict]]:
    """Build the GTFS tables for trips that all run on route `R` on the given days."""
    return {
        "stop_times": calls(**schedules),
        "trips": make_trips(**dict.fromkeys(schedules, "R")),
        "calendar_dates": [
            {"service_id": "S", "date": day, "exception_type": 1} for day in days
        ],
    }


def reported(
    trip: str,
    feed_ts: int,
    relationship: int = 0,
    *stop_updates: dict,
    start_date: str | None = None,
) -> dict:
    """Build a nested feed entity row with `MONDAY` as its run date."""
    trip_descriptor = {"start_date": start_date, "schedule_relationship": relationship}
    trip_update = {"trip": trip_descriptor, "stop_time_update": list(stop_updates)}
    return {
        "feed_ts": feed_ts,
        "id": trip,
        "run_date": MONDAY,
        "trip_update": trip_update,
    }
