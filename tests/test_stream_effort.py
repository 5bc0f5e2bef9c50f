"""Test that streaming queries avoid unnecessary shuffles."""

from railtempo.streaming.trips import stream_distinct_updates
from tests.support.build import write_tables
from tests.support.by_hand import arrives, later
from tests.support.effort import effort_of


def test_deduplication_shuffles_each_update_once(spark, tmp_path):
    updates = [arrives(f"t{n}", "A", "08:00", day=later(n % 3)) for n in range(3000)]
    input_dir = write_tables(tmp_path, trip_updates=updates + updates[:100])
    with effort_of(spark) as metrics:
        assert stream_distinct_updates(spark, input_dir).count() == len(updates)
    assert metrics.shuffled_rows < 1.1 * len(updates)
