"""Check that the as-run timetable's shuffle volume scales with reported trip runs, not calendar length."""

from railtempo.jobs.as_run import as_run_timetable
from tests.support.build import MONDAY, write_tables
from tests.support.by_hand import arrives, later, planned
from tests.support.compare import assert_rows_equal
from tests.support.effort import effort_of


def test_stop_times_are_not_expanded_for_days_without_updates(spark, tmp_path):
    stop_count, day_count = 50, 300
    timetable = planned(
        *map(later, range(day_count)),
        t=", ".join(f"S{n} 09:{n:02}" for n in range(stop_count)),
    )
    data_dir = write_tables(
        tmp_path, trip_updates=[arrives("t", "S1", "08:03", 120)], **timetable
    )
    expected = [
        (MONDAY, "unknown", None, 2),
        (MONDAY, "reported", 120, 1),
        (MONDAY, "carried", 120, 2 * stop_count - 3),
    ]
    with effort_of(spark) as metrics:
        assert_rows_equal(
            as_run_timetable(spark, data_dir)
            .groupBy("service_date", "source", "delay_s")
            .count(),
            expected,
        )
    assert metrics.shuffled_rows < stop_count * day_count / 2
