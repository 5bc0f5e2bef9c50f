"""Check that tasks build the delay fact table without buffering updates in memory."""

from railtempo.jobs.gold import fact_train_trips, route_delay_ranking
from tests.conftest import settings
from tests.support.build import write_tables
from tests.support.by_hand import arrives, later, named, make_trips
from tests.support.compare import assert_rows_equal
from tests.support.effort import NO_BROADCAST_CONF, effort_of

NUM_UPDATES = 120_000


def write_many_updates(output_dir):
    updates = [
        arrives("t", "A", "08:00", 60, day=later(offset)) for offset in range(3)
    ] * (NUM_UPDATES // 3)
    return write_tables(
        output_dir,
        trip_updates=updates,
        trips=make_trips(t="R"),
        routes=named(R="A - B"),
    )


def test_partitioned_fact_write_avoids_sort(spark, tmp_path):
    with effort_of(spark) as metrics:
        assert (
            fact_train_trips(spark, write_many_updates(tmp_path)).count() == NUM_UPDATES
        )
    assert metrics.task_memory < 40 * NUM_UPDATES
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_trips_join_avoids_sorting_updates_when_broadcast_is_disabled(spark, tmp_path):
    with settings(spark, NO_BROADCAST_CONF), effort_of(spark) as metrics:
        assert_rows_equal(
            route_delay_ranking(spark, write_many_updates(tmp_path)),
            [("A - B", 60.0, 1)],
        )
    assert metrics.task_memory < 50 * NUM_UPDATES
