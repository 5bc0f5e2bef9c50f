"""Streams end with the same table however their input is ordered and batched, and wherever they are stopped."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import railtempo.streaming
from railtempo.sources.tables import BYTES_PER_BATCH_SETTING, read_tables, stream_table
from railtempo.streaming import downloads, routes, trips
from tests.conftest import settings
from tests.support.build import (
    MONDAY,
    TUESDAY,
    make_arrow_table,
    make_download,
    make_zip,
)
from tests.support.by_hand import arrives, later
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.plain import readable_blobs, read_table_rows
from tests.support.stops import run_with_injected_failures

STREAMS = [
    (downloads.feed_stream, downloads.append_feeds, "feed_blobs", []),
    (
        downloads.stream_timetable_refresh,
        downloads.refresh_trips,
        "timetable_archives",
        [],
    ),
    (
        routes.stream_route_delay,
        routes.update_route_means,
        "feed_entities",
        ["trips", "routes"],
    ),
    (
        routes.stream_route_windows,
        routes.update_route_periods,
        "trip_updates",
        ["trips"],
    ),
    (trips.stream_distinct_updates, trips.append_unseen_updates, "trip_updates", []),
    (trips.stream_delay_alerts, trips.update_alerts, "trip_updates", []),
    (trips.stream_trip_sessions, trips.update_journeys, "trip_updates", []),
]


def land(inbox: Path, source: str, rows: list[dict]) -> None:
    folder = inbox / f"{source}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(source, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    "report, job, source, static",
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_shuffled_batches_and_stops_change_nothing(
    spark, lake, tmp_path, odd_dir, report, job, source, static
):
    sql_file = Path(railtempo.streaming.__file__).with_name(f"{report.__name__}.sql")
    expected = (
        run_sql(sql_file, odd_dir)[1]
        if sql_file.exists()
        else collect_rows(report(spark, odd_dir))
    )
    rows = read_table_rows(odd_dir, source)
    random.Random(3).shuffle(rows)

    def run():
        return job(
            lake,
            stream_table(spark, str(tmp_path), source),
            *read_tables(spark, odd_dir, *static),
        )

    land(tmp_path, source, rows[0::3])
    land(tmp_path, source, rows[1::3])
    with settings(spark, {BYTES_PER_BATCH_SETTING: "1"}):
        run()
    land(tmp_path, source, rows[2::3])
    assert_rows_equal(run_with_injected_failures(lake, run), expected)
    land(tmp_path, source, [])
    assert_rows_equal(run(), expected)


def test_unreadable_blobs_are_set_aside_once(spark, lake, odd_dir):
    for _ in range(2):
        downloads.append_feeds(lake, stream_table(spark, odd_dir, "feed_blobs"))
    readable = {blob["blob_id"] for blob in readable_blobs(odd_dir)}
    blobs = read_table_rows(odd_dir, "feed_blobs")
    unreadable = [
        (blob["blob_id"], blob["content"])
        for blob in blobs
        if blob["blob_id"] not in readable
    ]
    assert unreadable
    assert_rows_equal(
        downloads.quarantine_table(lake, "feed_blobs")
        .read()
        .select("blob_id", "content"),
        unreadable,
    )


def test_an_export_without_rows_empties_only_its_network(spark, lake, tmp_path):
    def refresh(*archives):
        land(tmp_path, "timetable_archives", archives)
        dimension = downloads.refresh_trips(
            lake, stream_table(spark, str(tmp_path), "timetable_archives")
        )
        return dimension.select("network_id", "trip_id")

    one_trip = make_zip({"trips.txt": "trip_id\nA\n"})
    no_trip = make_zip({"trips.txt": "trip_id\n"})
    assert_rows_equal(
        refresh(
            make_download(1, 1, MONDAY, one_trip), make_download(2, 2, MONDAY, one_trip)
        ),
        [(1, "A"), (2, "A")],
    )
    assert_rows_equal(refresh(make_download(3, 1, TUESDAY, no_trip)), [(2, "A")])
    assert_rows_equal(refresh(make_download(4, 1, MONDAY, one_trip)), [(2, "A")])


def test_a_late_row_rewrites_only_the_days_it_touches(spark, lake, tmp_path):
    def follow(*updates):
        land(tmp_path, "trip_updates", updates)
        return trips.update_journeys(
            lake, stream_table(spark, str(tmp_path), "trip_updates")
        ).select("updates")

    follow(
        arrives("T", "A", None, seen="20:00"),
        *(arrives("T", "A", None, 0, "07:00", later(n)) for n in (1, 2, 3)),
    )
    untouched = trips.journeys(lake).read([later(2), later(3)]).inputFiles()
    assert_rows_equal(
        follow(arrives("T", "A", None, 0, "01:30", TUESDAY)), [(3,), (1,), (1,)]
    )
    assert trips.journeys(lake).read([later(2), later(3)]).inputFiles() == untouched
