"""Test earliest-arrival journeys on handcrafted networks and against a brute-force search."""

import random
from datetime import timedelta
from itertools import combinations

from railtempo.plans.journeys.demands import (
    cancellation_alternatives,
    route_end_journeys,
)
from tests.conftest import LARGE_DATA_CONF, settings
from tests.support.build import MONDAY, TUESDAY, WEDNESDAY, write_tables
from tests.support.by_hand import at, make_trips, planned, reported
from tests.support.compare import assert_rows_equal


def test_cancellation_alternatives_handle_overnight_transfers_mistyped_times_and_hubs(
    spark, tmp_path
):
    schedules = {
        "night": "A 23:00, C 24:00",
        "late": "A 23:00, B1 24:30",
        "too soon": "B2 00:34, C 01:00",
        "next day": "B2 00:35, C 01:30",
        "typo": "D 08:00, G 09:00",
        "mistyped": "D 08:00, E 18:30, F 09:00, G 09:30",
        "via hub": "H 06:00, S7 07:00",
        "feeder": "H 06:00, hub 06:30",
        **{
            f"spoke {n}": f"hub {6 + n // 60}:{n % 60:02}, S{n % 20} {8 + n // 60}:{n % 60:02}"
            for n in range(600)
        },
        "only": "X 08:00, Y 09:00",
        "round": "X 10:00, Z 11:00, X 12:00",
    }
    entities = [
        reported(trip, 1, 3)
        for trip in ("night", "typo", "via hub", "only", "round", "late")
    ]
    input_dir = write_tables(
        tmp_path,
        feed_entities=[
            *entities,
            reported("late", 2),
            reported("feeder", 1, 3, start_date="20261231"),
        ],
        stops=[
            {"stop_id": platform, "parent_station": "B"} for platform in ("B1", "B2")
        ],
        **planned(MONDAY, TUESDAY, **schedules),
    )
    expected = [
        ("night", MONDAY, "A", "C", at("23:00"), at("00:30", TUESDAY), 2),
        ("typo", MONDAY, "D", "G", at("08:00"), at("08:30"), 1),
        ("via hub", MONDAY, "H", "S7", at("06:00"), at("07:47"), 2),
        ("only", MONDAY, "X", "Y", at("08:00"), None, None),
    ]
    assert_rows_equal(cancellation_alternatives(spark, input_dir), expected)


def test_route_journeys_prefer_earliest_arrival_then_fewest_legs(spark, tmp_path):
    schedules = dict(
        slow="A 08:00, C 12:00",
        one="A 08:10, B 09:00",
        two="B 09:05, C 10:00",
        twin="A 09:00, C 10:00",
    )
    tables = planned(TUESDAY, MONDAY, **schedules) | {
        "trips": make_trips(slow="R", one="Q", two=None, twin=None)
    }
    expected = [
        ("R", None, "slow", "A", "C", at("07:00"), at("11:00"), at("09:00"), 1, 7200),
        ("Q", None, "one", "A", "B", at("07:10"), at("08:00"), at("08:00"), 1, 0),
    ]
    assert_rows_equal(
        route_end_journeys(spark, write_tables(tmp_path, **tables)), expected
    )


def test_route_journeys_can_exceed_one_day(spark, tmp_path):
    schedules = {
        "closed": "D 08:00, E 09:00",
        "next day": "D 07:30, E 10:00",
        "alone": "X 08:00, Y 58:00",
        "slow": "A 08:00, C 40:00",
        "one": "A 09:00, B 20:00",
        "two": "B 09:00, C 12:00",
    }
    route_by_trip = dict.fromkeys(schedules) | {
        "closed": "P",
        "alone": "Q",
        "slow": "R",
    }
    tables = planned(MONDAY, TUESDAY, **schedules) | {
        "trips": make_trips(**route_by_trip)
    }
    # Disallow pickup on route P's first trip, so the best journey arrives much later than that trip.
    tables["stop_times"][0]["pickup_type"] = 1
    expected = [
        (
            "P",
            None,
            "closed",
            "D",
            "E",
            at("07:00"),
            at("08:00"),
            at("09:00", TUESDAY),
            1,
            -25 * 3600,
        ),
        (
            "Q",
            None,
            "alone",
            "X",
            "Y",
            at("07:00"),
            at("09:00", WEDNESDAY),
            at("09:00", WEDNESDAY),
            1,
            0,
        ),
        (
            "R",
            None,
            "slow",
            "A",
            "C",
            at("07:00"),
            at("15:00", TUESDAY),
            at("11:00", TUESDAY),
            2,
            4 * 3600,
        ),
    ]
    assert_rows_equal(
        route_end_journeys(spark, write_tables(tmp_path, **tables)), expected
    )


def test_cancellation_alternatives_match_brute_force_on_random_network(spark, tmp_path):
    rng = random.Random(2)
    trips = {}
    days = [MONDAY, TUESDAY, WEDNESDAY]
    for line in range(30):
        stops = [
            (f"s{rng.randrange(22)}", 35 * n + rng.choice([0] * 9 + [200]))
            for n in range(rng.randint(2, 6))
        ]
        rules = [
            {name: int(rng.random() < 0.1) for name in ("pickup_type", "drop_off_type")}
            for _ in stops
        ]
        for start in rng.sample(range(0, 1500, 5), 4):
            trips[f"{line}/{start}"] = [
                (stop, start + minute, rule)
                for (stop, minute), rule in zip(stops, rules)
            ]
    schedules = {
        trip: ", ".join(f"{stop} {m // 60}:{m % 60:02}" for stop, m, _ in calls)
        for trip, calls in trips.items()
    }
    tables = planned(*days, **schedules)
    cancelled = rng.sample(sorted(trips), 30)
    tables["stop_times"] = [
        call | trips[call["trip_id"]][call["stop_sequence"]][2]
        for call in tables["stop_times"]
    ]

    legs = [
        (from_stop, departure + 1440 * day, to_stop, arrival + 1440 * day)
        for trip, calls in trips.items()
        for (from_stop, departure, from_rule), (
            to_stop,
            arrival,
            to_rule,
        ) in combinations(calls, 2)
        for day in range(trip in cancelled, len(days))
        if arrival >= departure
        and not from_rule["pickup_type"]
        and not to_rule["drop_off_type"]
    ]

    def to_timestamp(minute):
        return at("00:00") + timedelta(minutes=minute - 60)

    expected = []
    for trip in cancelled:
        (origin, start, _), (destination, end, _) = trips[trip][0], trips[trip][-1]
        earliest, candidates = {origin: start - 5}, []
        for leg_count in range(1, 22):
            arrivals = [
                (dst, arrival)
                for src, departure, dst, arrival in legs
                if src in earliest and departure >= earliest[src] + 5
            ]
            for stop, arrival in arrivals:
                earliest[stop] = min(arrival, earliest.get(stop, arrival))
            candidates += [
                (to_timestamp(arrival), leg_count)
                for stop, arrival in arrivals
                if stop == destination and arrival <= start + 1440
            ]
        if origin != destination:
            expected.append(
                (
                    trip,
                    MONDAY,
                    origin,
                    destination,
                    to_timestamp(end),
                    *min(candidates, default=(None, None)),
                )
            )
    assert {None, 1, 2, 3} <= {row[-1] for row in expected}
    input_dir = write_tables(
        tmp_path, feed_entities=[reported(trip, 1, 3) for trip in cancelled], **tables
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(cancellation_alternatives(spark, input_dir), expected)
