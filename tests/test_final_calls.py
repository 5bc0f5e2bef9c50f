"""Check that reports built on materialized final calls match results computed from all snapshots."""

from pathlib import Path

import pytest

import railtempo
from railtempo.jobs.days import collect_distinct_days
from railtempo.jobs.update_tables import write_final_calls
from railtempo.plans.observed import stored_final_calls
from railtempo.reports import discover_reports
from railtempo.sources.tables import read_table
from railtempo.storage.lake import Lake
from tests.support.build import EPOCH, MONDAY, TUESDAY, make_dataframe, update
from tests.support.compare import assert_rows_equal, run_sql

REPORTS = (
    "route_daily_punctuality route_day_anomalies worst_runs_per_day late_streaks delay_by_weekday_hour "
    "station_delay_percentiles stop_disruption_episodes knock_on_chains"
).split()


@pytest.fixture(scope="module")
def half_stored(spark, sample_dir, tmp_path_factory):
    """Build a lake with the sample updates and timetable, and materialize final calls for every other day."""
    root = tmp_path_factory.mktemp("half_stored")
    updates = read_table(spark, sample_dir, "trip_updates")
    for name in ("trips", "routes", "stops"):
        read_table(spark, sample_dir, name).write.parquet(f"{root}/{name}.parquet")
    lake = Lake(spark, root)
    lake.trip_updates().replace(updates)
    write_final_calls(lake, collect_distinct_days(updates)[::2])
    return lake


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql_when_partially_materialized(
    spark, half_stored, sample_dir, name
):
    [sql_file] = Path(railtempo.__file__).parent.rglob(f"{name}.sql")
    assert_rows_equal(
        discover_reports()[name](spark, half_stored.root),
        run_sql(sql_file, sample_dir)[1],
    )


def test_refresh_rewrites_only_changed_days_and_keeps_cleared_day_empty(spark, lake):
    days = [MONDAY, TUESDAY]
    table = stored_final_calls(lake)
    lake.trip_updates().load_days(
        make_dataframe(
            spark, "trip_updates", [update("A", "P", day, EPOCH) for day in days]
        ),
        days,
    )
    assert table.renew(days) == days and table.renew(days) == []
    lake.trip_updates().load_days(make_dataframe(spark, "trip_updates", []), [TUESDAY])
    assert_rows_equal(table.read().select("run_date"), [(MONDAY,)])
    assert table.renew(days) == [TUESDAY]
    assert_rows_equal(table.read().select("run_date"), [(MONDAY,)])
