"""Test that conformance rules minimize shuffles of stop_times, by far the largest file."""

from railtempo.plans.conformance.opened import open_archives
from railtempo.plans.conformance.trip_rules import check_trips
from tests.conftest import settings
from tests.support.build import MONDAY, make_download, make_dataframe, make_zip
from tests.support.compare import assert_rows_equal
from tests.support.effort import NO_BROADCAST_CONF, effort_of


def test_check_trips_shuffles_once_by_stop_and_once_by_trip(spark):
    stop_times = [
        f"t{trip},S{n},{n},08:{n:02}:00,08:{n:02}:00"
        for trip in range(50)
        for n in range(60)
    ]
    files = {
        "stop_times": [
            "trip_id,stop_id,stop_sequence,arrival_time,departure_time",
            *stop_times,
            "t7,S0,60,7:00:00,7:00:00",
        ],
        "stops": ["stop_id,stop_lat,stop_lon", *(f"S{n},48,2" for n in range(60))],
        "trips": ["trip_id,route_id", *(f"t{trip},R" for trip in range(50))],
        "routes": ["route_id,route_type", "R,2"],
    }
    archive = make_download(
        1,
        1,
        MONDAY,
        make_zip({f"{name}.txt": "\n".join(lines) for name, lines in files.items()}),
    )
    timetables = open_archives(
        make_dataframe(spark, "timetable_archives", [archive]), files
    )
    with settings(spark, NO_BROADCAST_CONF), effort_of(spark) as metrics:
        assert_rows_equal(
            check_trips(timetables).select("rule", "example"),
            [("times_run_backwards", "t7")],
        )
    assert metrics.shuffled_rows < 3 * len(stop_times)
