"""Test that connections are matched using short time buckets per stop."""

from railtempo.operators.ordered import MAX_GROUP_ROWS_SETTING
from railtempo.plans.delays.knock_on import missed_connections
from tests.conftest import settings
from tests.support.build import write_tables
from tests.support.by_hand import arrives, later, leaves
from tests.support.compare import assert_rows_equal
from tests.support.effort import effort_of


def test_transfers_at_busy_stop_shuffle_once_and_match_across_time_buckets(
    spark, tmp_path
):
    num_hours, num_platforms, updates = 240, 30, []
    for hour in range(num_hours):
        updates.append(
            arrives(
                f"in {hour}", "A", f"{hour % 24:02}:50", 1200, day=later(hour // 24)
            )
        )
        updates.append(
            leaves(
                arrives(f"out {hour}", "B0", None, day=later(hour // 24)),
                f"{hour % 24:02}:05",
            )
        )
    transfers = [
        {"from_stop_id": "A", "to_stop_id": f"B{n}", "min_transfer_time": 901}
        for n in range(num_platforms)
    ]
    input_dir = write_tables(tmp_path, trip_updates=updates, transfers=transfers)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "100"}), effort_of(spark) as metrics:
        assert_rows_equal(
            missed_connections(spark, input_dir),
            [("A", "B0", num_hours - 1, num_hours - 1, 1.0)],
        )
    assert metrics.shuffled_rows < 1.5 * num_hours * num_platforms
