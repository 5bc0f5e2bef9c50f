"""Test that the journey search limits shuffle volume by pruning irrelevant trips."""

from railtempo.plans.journeys.demands import (
    cancellation_alternatives,
    route_end_journeys,
)
from tests.support.build import MONDAY, write_tables
from tests.support.by_hand import at, later, make_trips, planned, reported
from tests.support.compare import assert_rows_equal
from tests.support.effort import effort_of

LINES = range(600)


def test_hub_transfers_avoid_quadratic_shuffle(spark, tmp_path):
    schedules = {f"direct {n}": f"A{n} 08:00, B{n} 09:00" for n in LINES}
    entities = [reported(trip, 1, 3) for trip in schedules]
    schedules |= {f"in {n}": f"A{n} 08:00, hub 09:00" for n in LINES}
    schedules |= {f"out {n}": f"hub 10:00, B{n} 11:00" for n in LINES}
    input_dir = write_tables(
        tmp_path, feed_entities=entities, **planned(MONDAY, **schedules)
    )
    expected = [
        (f"direct {n}", MONDAY, f"A{n}", f"B{n}", at("08:00"), at("10:00"), 2)
        for n in LINES
    ]
    with effort_of(spark) as metrics:
        assert_rows_equal(cancellation_alternatives(spark, input_dir), expected)
    assert metrics.shuffled_rows < len(LINES) ** 2 / 4


def test_routes_through_hub_are_not_joined_to_all_trips_or_later_service_days(
    spark, tmp_path
):
    schedules = {f"t{n}": f"A{n} 08:00, hub {9 + n % 2}:00, B{n} 11:00" for n in LINES}
    tables = planned(*map(later, range(100)), **schedules) | {
        "trips": make_trips(**{trip: trip for trip in schedules})
    }
    expected = [
        (
            f"t{n}",
            None,
            f"t{n}",
            f"A{n}",
            f"B{n}",
            at("07:00"),
            at("10:00"),
            at("10:00"),
            1,
            0,
        )
        for n in LINES
    ]
    with effort_of(spark) as metrics:
        assert_rows_equal(
            route_end_journeys(spark, write_tables(tmp_path, **tables)), expected
        )
    assert metrics.shuffled_rows < len(LINES) ** 2 / 3
