"""Edge-case tests for reports, using small inputs and manually calculated expected results."""

from datetime import date, datetime
from math import radians

import pytest

from railtempo.plans.delays.runs import trains_under_way
from railtempo.reports import discover_reports
from tests.support.build import EPOCH, MONDAY, TUESDAY, unix_time, write_tables
from tests.support.by_hand import (
    arrives,
    at,
    calls,
    departs,
    later,
    leaves,
    named,
    make_trips,
    planned,
    reported,
)
from tests.support.compare import assert_rows_equal
from tests.test_against_sql import SQL_FILES

KM_PER_DEGREE = radians(6371)
CASES = {}


def register_case(report: str, expected: list[tuple], **tables: list[dict]) -> None:
    CASES[report] = tables, expected


def station(stop_id: str, lat: float, **overrides: object) -> dict:
    return {
        "stop_id": stop_id,
        "stop_lat": lat,
        "stop_lon": 2.0,
        "location_type": 1,
        **overrides,
    }


# Trip T is duplicated and has a final delay of 60 s, U has a null route, and "t " matches no trip.
FACT_TABLES = {
    "trip_updates": [
        arrives("T", "A", None),
        arrives("T", "B", "09:00", 300),
        arrives("T", "C", "10:00", 60),
        arrives("U", "B", "09:30", -30),
        arrives("t ", "B", "09:30", 999),
    ],
    "trips": make_trips(T="R", U=None) + make_trips(T="R"),
    "routes": named(R="North - East"),
}
register_case(
    "dim_trips", [("T", "R", None), ("T", "R", None), ("U", None, None)], **FACT_TABLES
)
register_case("train_delay", [("R", 60.0), (None, -30.0)], **FACT_TABLES)
register_case(
    "latest_arrival_per_trip",
    [("T", at("10:00"), 2, 60.0), ("U", at("09:30"), 1, -30.0)],
    **FACT_TABLES,
)
register_case("route_delay_ranking", [("North - East", 120.0, 1)], **FACT_TABLES)
register_case("terminal_pair_delay", [("East", "North", 1, 6, 120.0)], **FACT_TABLES)
register_case("fact_reconciliation", [(MONDAY, 5, 1, 1, 1, 7, 3, 1)], **FACT_TABLES)
register_case(
    "fact_day_overwrite",
    [("day", MONDAY, 4, 330), ("table", MONDAY, 4, 330)],
    **FACT_TABLES,
)
register_case(
    "gold_build",
    [
        ("dim_trips", MONDAY, 3, 0),
        ("dim_routes", MONDAY, 1, 0),
        ("fact_train_trips", MONDAY, 7, 0),
        ("train_delay", MONDAY, 2, 0),
    ],
    **FACT_TABLES,
)
register_case(
    "delay_rollup",
    [
        ("total", None, None, None, 7, 2, 690 / 7, 138.0),
        ("agency", "O", None, None, 6, 1, 120.0, 180.0),
        *(
            (level, "O", "R", None, 6, 1, 120.0, 180.0)
            for level in ("route", "direction")
        ),
        *(
            (level, None, None, None, 1, 1, -30.0, -30.0)
            for level in ("agency", "route", "direction")
        ),
    ],
    **FACT_TABLES,
)
register_case(
    "fact_train_trips",
    [("T", "R", at("23:59"), 5, at("12:00"), TUESDAY)],
    trip_updates=[
        {**arrives("T", "A", "23:59", 5), "run_date": TUESDAY},
        arrives("t", "A", "08:00"),
    ],
    trips=make_trips(T="R"),
)

ROUTE_TABLES = {"routes": named(a="Évry - B - C", b="X-Y", c=None) + named(b="X-Y")}
register_case(
    "dim_routes",
    [
        ("a", None, "Évry - B - C", "Évry", "B"),
        *[("b", None, "X-Y", "X-Y", "")] * 2,
        ("c", *[None] * 4),
    ],
    **ROUTE_TABLES,
)
register_case(
    "dq_summary",
    [
        ("unique_route_id", 1, False),
        ("not_null_route_id", 0, True),
        *((f"not_null_terminal_station_{terminal}", 1, False) for terminal in (1, 2)),
    ],
    **ROUTE_TABLES,
)
register_case(
    "dq_failing_routes",
    [("unique_route_id", "b", None, "X-Y")] * 2
    + [(f"not_null_terminal_station_{n}", "c", None, None) for n in (1, 2)],
    **ROUTE_TABLES,
)
register_case(
    "terminal_station_match",
    [("Évry", 2, "1"), ("B", 0, None), ("X-Y", 1, "3")],
    stops=[
        station(str(n), 0, stop_name=name)
        for n, name in enumerate(["EVRY", " évry.", "x y"], 1)
    ],
    **ROUTE_TABLES,
)
register_case(
    "timetable_integrity",
    [("repeated", "routes.route_id", "b", 2), ("dangling", "routes.agency_id", "O", 4)],
    agency=[{"agency_id": None}],
    **ROUTE_TABLES,
)

register_case(
    "missed_connections",
    # A scheduled gap of 299 s is too short to connect. The first arrival connects at 300 s; the second misses by 1 s.
    [("P", "Q", 2, 1, 0.5)],
    trip_updates=[
        *(
            arrives("in", "P", "08:00"),
            departs("too soon", "Q", "08:04:59"),
            departs("on", "Q", "08:05"),
        ),
        *(arrives("late", "P", "10:55:01", 3301), departs("an hour on", "Q", "11:00")),
        *(
            arrives("alone", "P", "14:00"),
            departs("alone", "Q", "14:10"),
            departs("too late", "Q", "15:00:01"),
        ),
    ],
    transfers=[
        {"from_stop_id": "P", "to_stop_id": "Q", "min_transfer_time": seconds}
        for seconds in (60, 300)
    ],
)
register_case(
    "knock_on_chains",
    [
        (MONDAY, trip, MONDAY, root, depth)
        for trip, root, depth in zip("abcde", "aaade", [0, 1, 2, 0, 0])
    ],
    trip_updates=[
        *(
            arrives("a", "P", "08:00", 301),
            arrives("b", "P", "08:30", 400),
            arrives("b", "Q", "09:00", 400),
        ),
        *(arrives("c", "Q", "09:00:01", 400), arrives("punctual", "Q", "09:20", 300)),
        *(arrives("d", "Q", "09:30:02", 400), arrives("e", "Q", "09:30:02", 400)),
    ],
)
register_case(
    "unknown_trip_matching",
    [(MONDAY, "x", 3, "U", 3), (MONDAY, "y", 2, "T", 2), (MONDAY, "z", 2, None, None)],
    trip_updates=[
        *(
            arrives("x", "A", "07:01", 60),
            arrives("x", "B", "08:00"),
            arrives("x", "C", "09:00"),
        ),
        *(
            arrives("y", "A", "07:00"),
            arrives("y", "B", "08:00"),
            arrives("T", "A", "07:00"),
        ),
        *(arrives("z", "A", "07:00"), arrives("z", "B", "08:00:01")),
    ],
    **planned(MONDAY, T="A 08:00, B 09:00", U="A 08:00, B 09:00, C 10:00"),
)
register_case(
    "reported_vs_timetable_delay",
    [
        ("T", "A", at("07:01:01"), 0, at("07:00"), 61),
        ("T", "A", at("19:00"), 0, at("07:00"), 43_200),
    ],
    trip_updates=[
        *(
            arrives("T", "A", arrival_time)
            for arrival_time in ("07:01", "07:01:01", "19:00")
        ),
        arrives("T", "A", "19:00:01", day=TUESDAY),
    ],
    **planned(MONDAY, TUESDAY, T="A 08:00"),
)
register_case(
    "segment_delay_gain",
    [("A", "B", 2, 70, 35.0, 90)],
    trip_updates=[
        *(
            departs("T", "A", "08:00", 30),
            arrives("T", "B", "09:00", 120),
            arrives("T", "C", "10:00", 500),
        ),
        *(
            departs("U", "A", "08:00", 20),
            *[arrives("U", "B", "09:00")] * 2,
            arrives("U", "X", "08:30", seen="11:00"),
        ),
    ],
)
register_case(
    "trains_under_way",
    [(at("08:00"), 1, 0), (at("08:15"), 2, 1), (at("08:30"), 1, 1)],
    trip_updates=[
        *(
            departs("T", "A", "08:00"),
            arrives("T", "B", "08:30", 300),
            arrives("T", "C", "23:00", seen="11:00"),
        ),
        *(departs("U", "A", "08:00:01"), arrives("U", "B", "08:30:01", 301)),
    ],
)
DWELL_UPDATE = leaves(arrives("T", "A", "08:00"), "08:03", 60)
register_case(
    "stop_dwell_times",
    [("A", 2, 90.0, 149.5, 0.5)],
    trip_updates=[
        DWELL_UPDATE,
        {**DWELL_UPDATE, "run_date": later(3)},
        leaves(arrives("U", "A", "09:00"), "09:01:59", 59),
    ],
)
BUNCHED_DEPARTURES = [
    departs("T", "A", "08:00"),
    departs("U", "A", "08:15", 300),
    departs("V", "A", "08:20"),
]
register_case(
    "excess_wait_times",
    # Scheduled headways are 10 and 10 minutes, actual 15 and 5. A duplicate row on a later run date has no effect.
    [("R", None, "A", 300.0, 375.0, 75.0)],
    trip_updates=[
        *BUNCHED_DEPARTURES,
        {**BUNCHED_DEPARTURES[0], "run_date": later(3)},
        leaves(arrives("V", "A", None, day=later(3)), "08:20"),
    ],
    trips=make_trips(T="R", U="R", V="R"),
)

# T has a predicted delay of 10 minutes, then 5, and arrives 301 s late. U arrives exactly 300 s late.
PREDICTION_TABLES = {
    "trip_updates": [
        arrives("T", "A", "10:10", 600, "06:00"),
        arrives("T", "A", "10:05", 300, "09:00"),
        arrives("T", "A", "10:05", 300, "09:50"),
        arrives("T", "A", "10:05:01", 301, "11:20"),
        arrives("U", "A", "10:04", 300, "06:00"),
    ],
    "trips": make_trips(T="R", U="R"),
    "stops": [
        {"stop_id": "A", "parent_station": "S"},
        {"stop_id": "S", "stop_name": "Hall"},
    ],
}
register_case(
    "route_daily_punctuality",
    [(MONDAY, "R", 2, 1, 0.5, 300.5, 301)],
    **PREDICTION_TABLES,
)
register_case(
    "worst_runs_per_day",
    [(MONDAY, 1, "T", 301, "R", None), (MONDAY, 2, "U", 300, "R", None)],
    **PREDICTION_TABLES,
)
register_case(
    "delay_by_weekday_hour",
    [(1, 11, 1, 301.0, 1.0), (1, 10, 1, 300.0, 0.0)],
    **PREDICTION_TABLES,
)
register_case(
    "station_delay_percentiles", [("S", "Hall", 2, 300, 301, 301)], **PREDICTION_TABLES
)
register_case("approx_frequent_late_stops", [("A", 2, 2)], **PREDICTION_TABLES)
register_case(
    "prediction_error_by_horizon",
    [(180, 1, 299.0, 299.0), (60, 1, -1.0, 1.0), (15, 1, -1.0, 1.0)],
    **PREDICTION_TABLES,
)
register_case(
    "feed_gaps", [(at("06:00"), at("09:00"), 10_800, 2, 1)], **PREDICTION_TABLES
)
register_case(
    "prediction_change_log",
    [
        (MONDAY, "T", "A", at("06:00"), 600, None, at("09:00")),
        (MONDAY, "T", "A", at("09:00"), 300, 600, at("11:20")),
        (MONDAY, "T", "A", at("11:20"), 301, 300, None),
        (MONDAY, "U", "A", at("06:00"), 300, None, None),
    ],
    **PREDICTION_TABLES,
)
register_case(
    "stop_state_upsert",
    [("T", "A", None, 0, None, 5, at("12:00"), MONDAY)],
    trip_updates=[
        arrives("T", "A", None, 5),
        {**arrives("T", "A", "09:00", 60, "08:00"), "run_date": TUESDAY},
    ],
)

DAILY_DELAY_TABLES = {
    "trip_updates": [
        arrives("T", "A", "08:00", delay, day=later(day))
        for day, delay in {
            0: 301,
            1: 400,
            3: 302,
            4: 300,
            **dict.fromkeys(range(5, 11), 0),
        }.items()
    ],
    "trips": make_trips(T="R"),
}
register_case(
    "late_streaks", [("T", MONDAY, later(3), 3, 1003, False)], **DAILY_DELAY_TABLES
)
register_case(
    "route_day_anomalies",
    [
        ("R", later(n), mean, 0.0, mean / 60)
        for n, mean in {0: 301.0, 1: 400.0, 3: 302.0}.items()
    ],
    **DAILY_DELAY_TABLES,
)
register_case(
    "route_delay_trend",
    [
        ("R", MONDAY, 2, 30.0, 30.0, None),
        ("R", later(6), 1, 0.0, 20.0, None),
        ("R", later(7), 1, 8.0, 4.0, 30.0),
    ],
    trip_updates=[
        arrives("T", "A", None, delay, day=later(day))
        for day, delay in [(0, 0), (0, 60), (6, 0), (7, 8)]
    ],
    trips=make_trips(T="R"),
)
register_case(
    "delay_carryover_fit",
    [("R", 3, 2.0, 10.0, 1.0)],
    trip_updates=[
        arrives("T", "A", arrival_time, delay, day=later(day))
        for day in range(3)
        for arrival_time, delay in [
            ("08:00", 60 * day),
            ("09:00", 120 * day + 10),
            ("10:00", 21_601),
        ]
    ],
    trips=make_trips(T="R"),
)
register_case(
    "stop_disruption_episodes",
    [("A", at("08:00"), at("09:00"), 2, 2, 500)],
    trip_updates=[
        arrives("T", "A", "08:00", 301),
        arrives("U", "A", "09:00", 500),
        arrives("V", "A", "10:00:01", 900),
    ],
)
register_case(
    "update_quarantine",
    [
        ("T", "A", None, 0, None, -21_601, at("12:00"), MONDAY, "wild_delay"),
        ("T", "a", None, 0, None, 99_999, at("12:00"), MONDAY, "unknown_stop"),
    ],
    trip_updates=[
        arrives("T", "A", None, 21_600),
        arrives("T", "A", None, -21_601),
        arrives("T", "a", None, 99_999),
    ],
    stops=[{"stop_id": "A"}] * 2,
)

DELAYS_BY_SNAPSHOT = {
    "06:00": 899,
    "07:00": 900,
    "08:00": 301,
    "09:00": 950,
    "10:00": 300,
    "16:00": 0,
    "22:00:01": 901,
}
STREAM_TABLES = {
    "trip_updates": [
        arrives("T", "A", "23:00", delay, snapshot_time)
        for snapshot_time, delay in DELAYS_BY_SNAPSHOT.items()
    ]
}
register_case(
    "stream_delay_alerts",
    [
        (MONDAY, "T", at("07:00"), at("10:00"), 950),
        (MONDAY, "T", at("22:00:01"), None, 901),
    ],
    **STREAM_TABLES,
)
register_case(
    "stream_trip_sessions",
    [("T", at("06:00"), at("16:00"), 6, 0), ("T", *[at("22:00:01")] * 2, 1, 901)],
    **STREAM_TABLES,
)
REPEATED_TRIP_TABLES = {
    "trip_updates": [
        {**arrives("T", "A", "13:00", 301), "run_date": day}
        for day in (MONDAY, later(9))
    ]
}
register_case(
    "stream_distinct_updates",
    [("T", "A", None, 0, at("13:00"), 301, at("12:00"))],
    **REPEATED_TRIP_TABLES,
)
register_case(
    "stream_route_windows",
    [(at(f"{h}:00"), "R", 2, 2, 301.0, 301) for h in (10, 11, 12)],
    trips=make_trips(T="R"),
    **REPEATED_TRIP_TABLES,
)

SKIPPED_STOP_UPDATE = dict(
    arrival={"time": unix_time(at("08:00")), "delay": -7},
    departure={"time": 0},
    schedule_relationship=1,
)
ENTITY_TABLES = {
    "feed_entities": [
        reported("T", -1, 3),
        reported("T", 0, 0, SKIPPED_STOP_UPDATE),
        reported("U", 5, 0),
        reported("U", 5, 3),
    ],
    "trips": make_trips(T="R", U="R"),
    "routes": named(R="Line"),
}
register_case(
    "feed_flatten",
    [("T", "", None, 0, at("08:00"), -7, EPOCH, MONDAY)],
    **ENTITY_TABLES,
)
register_case("cancellation_rates", [("R", 2, 1, 1, 1, 0.5)], **ENTITY_TABLES)
register_case("stream_route_delay", [("Line", 1, -7.0)], **ENTITY_TABLES)

# T and U share a stop pattern an hour apart, V is a round trip, and W is in a separate connected component.
TIMETABLE = planned(
    MONDAY,
    T="A 08:00, B 08:30",
    U="A 09:00, B 09:30",
    V="B 23:00, C 24:10, B 25:00",
    W="X, Y",
)
register_case(
    "direct_station_pairs",
    [("A", "B", 2, 1800), ("B", "C", 1, 4200), ("C", "B", 1, 3000)],
    **TIMETABLE,
)
register_case(
    "fewest_trains_from_hub",
    [("B", 0), ("C", 1), ("A", None), ("X", None), ("Y", None)],
    **TIMETABLE,
)
register_case(
    "network_components",
    [*((stop_id, "A", 3) for stop_id in "ABC"), ("X", "X", 2), ("Y", "X", 2)],
    **TIMETABLE,
)
register_case(
    "route_stop_patterns",
    [
        ("R", None, "A>B", 2, True),
        ("R", None, "B>C>B", 1, False),
        ("R", None, "X>Y", 1, False),
    ],
    **TIMETABLE,
)
register_case(
    "stop_headways",
    [
        (MONDAY, "A", 2, 28_800, 32_400, 3600),
        (MONDAY, "B", 4, 30_600, 90_000, 48_600),
        (MONDAY, "C", 1, 87_000, 87_000, None),
    ],
    **TIMETABLE,
)
register_case(
    "trip_profiles",
    [
        *((trip, 2, "A", "B", 1800, 0.0) for trip in "TU"),
        ("V", 3, "B", "B", 7200, 2 * KM_PER_DEGREE),
        ("W", 2, "X", "Y", None, 0.0),
    ],
    stops=[station("A", 91), station("B", 48), station("C", 49)],
    **TIMETABLE,
)
register_case(
    "agency_daily_service",
    [("O", MONDAY, "Rail", 4, 1, 10_800), ("O", TUESDAY, "Rail", 0, 0, 0)],
    agency=[{"agency_id": "O", "agency_name": "Rail"}],
    routes=named(R=None),
    feed_info=[{"feed_start_date": MONDAY, "feed_end_date": TUESDAY}],
    **TIMETABLE,
)
register_case(
    "realtime_coverage",
    [(MONDAY, "R", 4, 1, 0.25)],
    trip_updates=[arrives(trip, "A", None) for trip in "TTu"],
    **TIMETABLE,
)
DST_CHANGE_DATE = date(2026, 10, 25)
register_case(
    "scheduled_stop_events",
    [
        (later(-2), "T", 0, "A", *[at("23:00", later(-2))] * 2),
        (DST_CHANGE_DATE, "T", 0, "A", *[at("00:00")] * 2),
    ],
    **planned(later(-2), DST_CHANGE_DATE, T="A 25:00"),
)
register_case(
    "stop_times_order_check",
    [("T", 1, 0, 0, 2)],
    stop_times=calls(T="A 18:00, B 8:60, C 9:00, D 9:30", U="A 8:00, B"),
)
register_case(
    "stop_times_interpolation",
    [
        (trip, stop_sequence, stop_id, seconds, seconds, source)
        for trip, stop_sequence, stop_id, seconds, source in [
            ("T", 0, "A", None, "unknown"),
            ("T", 1, "B", 3600.0, "given"),
            ("T", 2, "C", 3620.0, "interpolated"),
            ("T", 3, "D", 3645.0, "interpolated"),
            ("T", 4, "E", 3660.0, "given"),
        ]
    ],
    stop_times=[
        {**row, "shape_dist_traveled": km}
        for row, km in zip(calls(T="A, B 1:00, C 1h, D, E 1:01"), [0, 1, 1, 4, 5])
    ],
)
register_case(
    "as_run_timetable",
    # An overnight trip stops at A twice. Only the second arrival is reported, under the next run date.
    [
        *(
            (MONDAY, "T", 0, "A", event, at("22:00"), None, None, "unknown")
            for event in ("arrival", "departure")
        ),
        (
            MONDAY,
            "T",
            1,
            "A",
            "arrival",
            at("00:30", TUESDAY),
            at("00:37", TUESDAY),
            420,
            "reported",
        ),
        (
            MONDAY,
            "T",
            1,
            "A",
            "departure",
            at("00:30", TUESDAY),
            at("00:37", TUESDAY),
            420,
            "carried",
        ),
    ],
    trip_updates=[
        arrives("T", "A", "00:37", 400, day=TUESDAY),
        arrives("T", "A", "00:50", 1200, "00:10", TUESDAY),
    ],
    **planned(MONDAY, TUESDAY, T="A 23:00, A 25:30"),
)
register_case(
    "nearby_stations",
    [("A", "B", 8.9 * KM_PER_DEGREE, True)],
    stops=[
        station("A", 48),
        station("B", 48.0089),
        station("C", 48.0179),
        {"stop_id": "B1", "parent_station": "B"},
    ],
    transfers=[{"from_stop_id": "B1", "to_stop_id": "A", "transfer_type": 3}],
)
register_case(
    "similar_routes",
    [("P", "Q", 7, 0.7), ("Q", "R", 6, 6 / 7)],
    stop_times=calls(
        T=", ".join("ABCDEFGHIJ"), U=", ".join("GFEDCBA"), V=", ".join("ABCDEF")
    ),
    trips=make_trips(T="P", U="Q", V="R"),
)


@pytest.mark.parametrize("report", CASES)
def test_report_matches_manually_calculated_result(spark, tmp_path, report):
    tables, expected = CASES[report]
    assert_rows_equal(
        discover_reports()[report](spark, write_tables(tmp_path, **tables)), expected
    )


def test_every_report_with_reference_sql_has_manual_case():
    assert {file.stem for file in SQL_FILES} <= set(CASES)


def test_run_spanning_decades_is_counted_every_15_minutes(spark, tmp_path):
    outlier_update = {
        **departs("T", "A", "00:00"),
        "arrival_time": datetime(2066, 10, 26),
    }
    active_runs_df = trains_under_way(
        spark, write_tables(tmp_path, trip_updates=[outlier_update])
    )
    assert_rows_equal(
        active_runs_df.groupBy("runs").count(), [(1, (40 * 365 + 10) * 96)]
    )
