"""Test batch job output for incremental loads, reruns, re-downloads and interrupted runs."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from railtempo.jobs import (
    backfill,
    bronze,
    daily,
    gold,
    refresh,
    route_tables,
    silver,
    update_tables,
)
from railtempo.jobs.days import FIRST_DAY, collect_distinct_days
from railtempo.operators.data_tests import DataTest
from railtempo.schemas import TRIP_UPDATES
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.catalog import create_temp_views
from railtempo.storage.lake import Lake
from tests.support.build import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_download,
    feed,
    make_dataframe,
    header,
    timetable,
    update,
    make_zip,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import read_table_rows
from tests.support.stops import (
    INJECTED_FAILURE_MESSAGE,
    run_with_injected_failures,
    stopping_after,
)

# Synthetic error response that a server returns in place of the requested file.
ERROR_PAGE = b"<html>Service unavailable</html>"
NOON = datetime(2026, 10, 26, 12)


@pytest.fixture
def archives(spark):
    return lambda *rows: make_dataframe(
        spark, "timetable_archives", [make_download(*row) for row in rows]
    )


@pytest.fixture
def blobs(spark):
    return lambda *rows: make_dataframe(
        spark, "feed_blobs", [make_download(*row) for row in rows]
    )


def test_newer_archive_overwrites_only_its_network_and_day(lake, archives):
    initial_df = archives(
        (1, 1, MONDAY, timetable("A")),
        (2, 1, TUESDAY, timetable("B")),
        (3, 2, TUESDAY, timetable("C")),
    )
    daily.load_timetable(lake, initial_df, [MONDAY, TUESDAY])
    incoming_df = archives(
        (4, 1, TUESDAY, timetable("D")),
        (5, 1, TUESDAY, ERROR_PAGE),
        (0, 2, TUESDAY, timetable("old")),
    )
    audit_df = daily.load_timetable(lake, incoming_df, [TUESDAY])

    trips_table = lake.silver("trips")
    assert_rows_equal(
        trips_table.read().select("run_date", "trip_id"),
        [(MONDAY, "A"), (TUESDAY, "C"), (TUESDAY, "D")],
    )
    assert (TUESDAY, "trips", 2, 2, trips_table.day_path(TUESDAY)) in collect_rows(
        audit_df
    )
    assert_rows_equal(
        bronze.read_landed(lake.archives(), None, bronze.UNREADABLE).select("content"),
        [(ERROR_PAGE,)],
    )


def test_table_missing_from_newer_archive_has_its_partition_cleared(
    lake, archives, caplog
):
    daily.load_timetable(lake, archives((1, 1, MONDAY, timetable("A"))), [MONDAY])
    newer_archive = make_zip(
        {"sub/": "", "trips.txt": "trip_id\n", "shapes.txt": "shape_id\nS\n"}
    )
    audit_df = daily.load_timetable(
        lake, archives((2, 1, MONDAY, newer_archive)), [MONDAY]
    )
    assert_rows_equal(audit_df.select("table_name", "row_count"), [("trips", 0)])
    assert lake.silver("routes").read().isEmpty()
    assert "shapes.txt" in caplog.text


def test_empty_feed_clears_its_partition_and_preserves_schema(lake, blobs):
    daily.load_feed(
        lake,
        blobs((1, 1, MONDAY, feed(A=60)), (2, 1, TUESDAY, feed(A=120))),
        [MONDAY, TUESDAY],
    )
    reloaded_df = daily.load_feed(lake, blobs((3, 1, TUESDAY, header(1))), [TUESDAY])
    assert (
        reloaded_df.isEmpty()
        and reloaded_df.schema.simpleString() == TRIP_UPDATES.simpleString()
    )
    assert_rows_equal(
        lake.silver("trip_updates").read().select("run_date", "arrival_delay"),
        [(MONDAY, 60)],
    )


def test_rejects_dates_before_collection_start(spark, lake, blobs):
    too_early = FIRST_DAY - timedelta(days=1)
    with pytest.raises(ValueError, match="first day"):
        daily.load_feed(lake, blobs(), [too_early])
    with pytest.raises(ValueError, match="first day"):
        backfill.backfill(
            lake,
            blobs(),
            make_dataframe(spark, "trip_updates", []),
            make_dataframe(spark, "trips", []),
            too_early,
            MONDAY,
        )


def test_prepare_tolerates_interruptions_and_failed_route_tests(lake, archives, blobs):
    archives_df = archives(
        (1, 1, MONDAY, timetable("A")),
        (2, 2, MONDAY, timetable("B")),
        (3, 1, TUESDAY, timetable("B")),
    )
    feeds_df = blobs((1, 1, MONDAY, feed(A=60, B=-30)), (2, 1, TUESDAY, feed(A=1, B=2)))
    daily.prepare(lake, archives_df, feeds_df, [TUESDAY])
    run_with_injected_failures(
        lake, lambda: daily.prepare(lake, archives_df, feeds_df, [MONDAY]), stride=5
    )

    fact_df = lake.fact().read().select("date", "trip_id", "trip_delay")
    assert_rows_equal(
        fact_df, [(MONDAY, "A", 60), (MONDAY, "B", -30), (TUESDAY, "B", 2)]
    )
    # The second network has no archive for Tuesday, so its Monday trip is retained.
    assert_rows_equal(lake.gold("dim_trips").read().select("trip_id"), [("B",), ("B",)])
    failed_df = daily.route_test_audit(lake).read().filter("NOT passed")
    assert_rows_equal(failed_df, [(MONDAY, "unique_route_id", 1, False)])


def test_refresh_publishes_tables_visible_to_other_sessions(
    spark, lake, archives, blobs
):
    archives_df = archives(
        (1, 1, MONDAY, timetable("A", shapes="shape_id,km\nS,\n")),
        (2, 1, TUESDAY, timetable("A")),
    )
    feeds_df = blobs((1, 1, MONDAY, feed(A=60)), (2, 1, TUESDAY, ERROR_PAGE))
    assert refresh.refresh(lake, archives_df, feeds_df, database="published") == MONDAY
    assert silver.read_current(lake, "shapes").collect() == [(1, MONDAY, 1, "S", None)]
    assert_rows_equal(spark.newSession().table("published.train_delay"), [("R", 60.0)])

    assert (
        refresh.refresh(
            lake, archives_df, blobs((3, 1, TUESDAY, feed(A=120))), database="published"
        )
        == TUESDAY
    )
    assert silver.current_other_tables(lake).values().isEmpty()
    reader_session = spark.newSession()
    assert_rows_equal(
        reader_session.table("published.fact_train_trips").select("date", "trip_delay"),
        [(MONDAY, 60), (TUESDAY, 120)],
    )
    create_temp_views(Lake(reader_session, lake.root))
    assert_rows_equal(
        gold.dashboard_ranking(reader_session), [("North - South", 90.0, 1)]
    )


def test_failed_data_test_skips_only_downstream_models(spark, lake, odd_dir):
    strict_models = [
        replace(gold.MODELS[0], tests=(DataTest("unique", "trip_id"),)),
        *gold.MODELS[1:],
    ]
    failures = gold.run_models(
        lake, gold.make_source_reader(spark, odd_dir), None, models=strict_models
    )
    assert set(failures) == {"dim_trips", "dim_routes"} and failures["dim_trips"] == 1
    assert not lake.fact().exists() and not lake.gold("train_delay").exists()


def test_backfill_resumes_from_unfinished_days(spark, lake, blobs):
    history_df = make_dataframe(
        spark,
        "trip_updates",
        [update("A", "P", MONDAY, NOON, 5), update("A", "P", TUESDAY, NOON, 7)],
    )
    trips_df = make_dataframe(spark, "trips", [{"trip_id": "A", "route_id": "R"}])

    def run_backfill(*downloads, **options):
        return backfill.backfill(
            lake, blobs(*downloads), history_df, trips_df, MONDAY, WEDNESDAY, **options
        )

    tuesday_feed = 1, 1, TUESDAY, feed(A=60, ghost=1)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE), stopping_after(
        lake, 2, within="gold"
    ):
        run_backfill(tuesday_feed, days_per_step=1)
    assert collect_distinct_days(
        backfill.backfill_ledger(lake).read(), column="date"
    ) == [MONDAY]
    monday_files = lake.fact().read([MONDAY]).inputFiles()

    completed_rows = [(MONDAY, "kept", 1, 1, 5), (TUESDAY, "replaced", 2, 1, 60)]
    assert_rows_equal(
        run_backfill(tuesday_feed), [*completed_rows, (WEDNESDAY, "missing", 0, 0, 0)]
    )
    wednesday_feed = 2, 1, WEDNESDAY, feed(A=9)
    assert_rows_equal(
        run_backfill(tuesday_feed, wednesday_feed),
        [*completed_rows, (WEDNESDAY, "added", 1, 1, 9)],
    )
    assert lake.fact().read([MONDAY]).inputFiles() == monday_files
    assert_rows_equal(
        run_backfill(tuesday_feed, wednesday_feed, redo=True),
        [*completed_rows, (WEDNESDAY, "added", 1, 1, 9)],
    )
    assert lake.fact().read([MONDAY]).inputFiles() != monday_files


def test_failed_validation_leaves_served_routes_unchanged(lake, archives):
    def make_routes_zip(*rows):
        return make_zip({"routes.txt": "\n".join(["route_id,route_long_name", *rows])})

    archives_df = archives(
        (1, 1, MONDAY, make_routes_zip("1,old")),
        (2, 1, TUESDAY, make_routes_zip("1,A")),
        (3, 1, WEDNESDAY, make_routes_zip(",B")),
    )
    for day in (TUESDAY, WEDNESDAY, MONDAY):
        audit_df = route_tables.publish_tested_routes(lake, archives_df, [day])
        assert_rows_equal(
            route_tables.served_routes(lake).read(), [("1", None, "A", "A", "")]
        )
    expected_dates = [(MONDAY, MONDAY), (TUESDAY, TUESDAY), (WEDNESDAY, TUESDAY)]
    assert_rows_equal(audit_df.select("run_date", "serving_date"), expected_dates)
    assert_rows_equal(
        route_tables.failed_routes(lake).read(),
        [(None, None, "B", "B", "", "not_null_route_id", WEDNESDAY)],
    )

    rerun_audit_df = route_tables.publish_tested_routes(
        lake, archives((4, 1, TUESDAY, make_routes_zip("1,C", "1,D"))), [TUESDAY]
    )
    assert_rows_equal(
        rerun_audit_df.filter("NOT published").select("run_date", "serving_date"),
        expected_dates[1:],
    )
    assert_rows_equal(
        route_tables.served_routes(lake).read(), [("1", None, "A", "A", "")]
    )


def test_route_upsert_is_order_independent_and_atomic(spark, lake, odd_dir):
    routes_df, archives_df = read_tables(spark, odd_dir, "routes", "timetable_archives")
    days = collect_distinct_days(archives_df)
    rows_before_failure = collect_rows(
        route_tables.upsert_routes(lake, routes_df, archives_df, days[1::2])
    )
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE), stopping_after(
        lake, 1
    ):
        route_tables.upsert_routes(lake, routes_df, archives_df, days[0::2])
    assert_rows_equal(route_tables.merged_routes(lake).read(), rows_before_failure)
    for batch_days in (days[0::2], days[:2]):
        merged_df = route_tables.upsert_routes(lake, routes_df, archives_df, batch_days)
    assert_rows_equal(
        merged_df,
        collect_rows(route_tables.routes_upsert(spark, odd_dir).drop("action")),
    )


def test_route_history_is_incremental_and_idempotent(spark, lake, odd_dir):
    archives_df = read_table(spark, odd_dir, "timetable_archives")
    days = collect_distinct_days(archives_df)
    expected = collect_rows(route_tables.route_history(spark, odd_dir))
    for day in days:
        history_df = route_tables.extend_route_history(
            lake, archives_df.filter(archives_df.run_date <= day), day
        )
    assert_rows_equal(history_df, expected)
    assert_rows_equal(
        route_tables.extend_route_history(lake, archives_df, days[2]), expected
    )


def test_stop_state_merge_is_unaffected_by_batching_and_interruptions(
    spark, lake, odd_dir
):
    updates_df = read_table(spark, odd_dir, "trip_updates")
    days = collect_distinct_days(updates_df)
    update_tables.merge_stop_state(lake, updates_df, days[8:])
    state_df = run_with_injected_failures(
        lake,
        lambda: update_tables.merge_stop_state(
            lake, updates_df, days, days_per_merge=3
        ),
    )
    assert_rows_equal(
        state_df, collect_rows(update_tables.stop_state_upsert(spark, odd_dir))
    )
    assert (
        list(map(date.fromisoformat, update_tables.stop_state(lake).notes()["days"]))
        == days
    )


def test_stop_state_and_backfill_rerun_include_late_arriving_rows(spark, lake, blobs):
    initial_rows = [update("A", "P", MONDAY, NOON, 5)]
    corrected_rows = [
        *initial_rows,
        update("A", "P", MONDAY, NOON, 7, recuperation_date=NOON + timedelta(hours=1)),
    ]
    trips_df = make_dataframe(spark, "trips", [{"trip_id": "A", "route_id": "R"}])
    for rows in (initial_rows, corrected_rows):
        history_df = make_dataframe(spark, "trip_updates", rows)
        update_tables.merge_stop_state(lake, history_df, [MONDAY])
        report_df = backfill.backfill(
            lake, blobs(), history_df, trips_df, MONDAY, MONDAY, redo=True
        )
    assert_rows_equal(report_df, [(MONDAY, "kept", 2, 2, 12)])
    assert_rows_equal(
        update_tables.merge_stop_state(lake, history_df, [MONDAY]).select(
            "arrival_delay"
        ),
        [(7,)],
    )
    assert update_tables.stop_state(lake).journal.version() == 2


def test_screening_preserves_and_counts_every_update(spark, lake, odd_dir):
    updates_df, stops_df = read_tables(spark, odd_dir, "trip_updates", "stops")
    days = collect_distinct_days(updates_df)
    update_tables.screen_updates(lake, updates_df, stops_df, days[:3])
    quarantined_count = update_tables.screen_updates(
        lake, updates_df, stops_df, days
    ).count()
    assert_rows_equal(
        update_tables.screened_updates(lake).read().select(*TRIP_UPDATES.names),
        collect_rows(updates_df),
    )
    totals_df = (
        update_tables.screening_audit(lake)
        .read()
        .groupBy()
        .sum("clean_rows", "quarantined_rows")
    )
    assert_rows_equal(
        totals_df,
        [
            (
                len(read_table_rows(odd_dir, "trip_updates")) - quarantined_count,
                quarantined_count,
            )
        ],
    )
