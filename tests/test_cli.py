"""End-to-end CLI tests, from downloaded files to dashboard output."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railtempo.cli import COMMANDS, main
from railtempo.plans.delays.routes import route_daily_punctuality
from railtempo.session import Settings
from tests.support.build import MONDAY, TUESDAY, WEDNESDAY, feed, timetable
from tests.support.compare import assert_rows_equal


@pytest.fixture
def call(spark, lake):
    return lambda *arguments: main([*map(str, arguments), "--root", lake.root], spark)


def write_downloads(downloads_dir, day, network_id, archive, blob):
    partition_dir = downloads_dir / f"run_date={day}" / f"network_id={network_id}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "gtfs.zip").write_bytes(archive)
    (partition_dir / "feed.pb").write_bytes(blob)


def test_pipeline_runs_from_downloads_to_dashboard(call, tmp_path):
    downloads = tmp_path / "downloads"
    write_downloads(
        downloads, MONDAY, 1, timetable("A", "B"), feed(A=60, B=120, ghost=999)
    )
    assert call("prepare", "--downloads", downloads, "--day", MONDAY) == 0
    assert call("gold", "--day", MONDAY) == 0
    assert call("test") == 0
    assert call("ranking", "--output", tmp_path / "ranking") == 0
    expected = [
        {"route_long_name": "North - South", "mean_trip_delay": 90.0, "position": 1}
    ]
    assert pq.read_table(tmp_path / "ranking").to_pylist() == expected

    for network_id in (1, 2):
        write_downloads(downloads, TUESDAY, network_id, timetable("A"), feed(A=0))
    assert call("prepare", "--downloads", downloads, "--day", TUESDAY) == 0
    assert call("test") == 1
    assert call("gold", "--day", TUESDAY, "--mode", "test") == 1
    assert call("gold", "--day", TUESDAY, "--mode", "build") == 0


def test_reports_run_on_ingested_data(call, tmp_path):
    def run_report(name, *columns):
        assert call("report", name, "--output", tmp_path / name) == 0
        return [
            tuple(row.values())
            for row in pq.read_table(tmp_path / name, columns=list(columns)).to_pylist()
        ]

    downloads = tmp_path / "downloads"
    write_downloads(downloads, MONDAY, 1, timetable("A", "B"), feed(A=60, B=120))
    write_downloads(downloads, TUESDAY, 1, timetable("A"), feed(A=600))
    for command in ("prepare", "load-entities"):
        assert (
            call(command, "--downloads", downloads, "--day", MONDAY, "--until", TUESDAY)
            == 0
        )
    assert_rows_equal(
        run_report("route_daily_punctuality", "run_date", "max_final_delay"),
        [(MONDAY, 120), (TUESDAY, 600)],
    )
    assert_rows_equal(run_report("cancellation_rates", "route_id", "runs"), [("R", 3)])
    assert_rows_equal(
        run_report("download_health", "run_date", "stop_updates"),
        [(MONDAY, 2), (TUESDAY, 1)],
    )


def test_reports_use_materialized_final_calls_until_partition_is_reloaded(
    spark, call, lake, tmp_path
):
    def assert_report(expected_delays, expected_scanned_days):
        report_df = route_daily_punctuality(spark, lake.root)
        assert_rows_equal(
            report_df.select("run_date", "max_final_delay"),
            zip([MONDAY, TUESDAY], expected_delays),
        )
        scanned_partitions = {
            Path(file).parent.name
            for file in report_df.inputFiles()
            if "/silver/trip_updates/" in file
        }
        assert scanned_partitions == {
            f"run_date={day}" for day in expected_scanned_days
        }

    date_args = ["--day", MONDAY, "--until", TUESDAY]
    for day in (MONDAY, TUESDAY):
        write_downloads(tmp_path / "first", day, 1, timetable("A"), feed(A=60))
    assert call("prepare", "--downloads", tmp_path / "first", *date_args) == 0
    assert call("final-calls", *date_args) == 0
    assert_report([60, 60], [])
    write_downloads(tmp_path / "second", TUESDAY, 1, timetable("A"), feed(A=600))
    assert call("load-feed", "--downloads", tmp_path / "second", "--day", TUESDAY) == 0
    assert_report([60, 600], [TUESDAY])
    assert call("final-calls", *date_args) == 0
    assert_report([60, 600], [])


def test_refresh_creates_typed_table_for_each_archive_member(call, tmp_path):
    shapes_csv = "shape_id,point,km,note\nH,1,0,\n7,02,1.5,\n"
    write_downloads(
        tmp_path / "downloads", MONDAY, 1, timetable("A", shapes=shapes_csv), feed(A=60)
    )
    assert call("refresh", "--downloads", tmp_path / "downloads") == 0
    for name in ("shapes", "trips"):
        assert call("table", name, "--output", tmp_path / name) == 0
    table = pq.read_table(tmp_path / "shapes").sort_by("point")
    assert table.column_names == [
        "network_id",
        "run_date",
        "row_no",
        "shape_id",
        "point",
        "km",
        "note",
    ]
    assert list(map(str, table.schema.types[3:])) == [
        "string",
        "int64",
        "double",
        "string",
    ]
    expected = [(1, MONDAY, 1, "H", 1, 0, None), (1, MONDAY, 2, "7", 2, 1.5, None)]
    assert [tuple(row.values()) for row in table.to_pylist()] == expected
    assert call("table", "levels") == 3
    assert pq.read_table(tmp_path / "trips")["trip_id"].to_pylist() == ["A"]


def test_streams_process_each_download_once(call, tmp_path):
    downloads = tmp_path / "downloads"
    for day, trip in [(MONDAY, "A"), (TUESDAY, "B")]:
        write_downloads(downloads, day, 1, timetable(trip), feed(**{trip: 60}))
        for command in ("stream-feeds", "stream-timetables"):
            assert (
                call(
                    command,
                    "--downloads",
                    downloads,
                    "--output",
                    tmp_path / trip / command,
                )
                == 0
            )
    assert sorted(
        pq.read_table(tmp_path / "B/stream-feeds")["trip_id"].to_pylist()
    ) == ["A", "B"]
    assert pq.read_table(tmp_path / "B/stream-timetables")["trip_id"].to_pylist() == [
        "B"
    ]


def test_backfill_reprocesses_overwritten_file(call, lake, tmp_path):
    feed_path = tmp_path / "downloads" / f"date={MONDAY}" / "feed.pb"
    feed_path.parent.mkdir(parents=True)
    for delay in (60, 120):
        feed_path.write_bytes(feed(A=delay))
        os.utime(feed_path, (delay, delay))
        assert (
            call("backfill", "--downloads", tmp_path / "downloads", "--day", MONDAY)
            == 0
        )
        assert_rows_equal(
            lake.silver("trip_updates").read().select("arrival_delay"), [(delay,)]
        )


def test_newer_timetable_preserves_historical_fact_rows(call, lake, tmp_path):
    downloads = tmp_path / "downloads"
    date_args = ["--day", MONDAY, "--until", TUESDAY]
    write_downloads(downloads, MONDAY, 1, timetable("A"), feed(A=1))
    write_downloads(downloads, TUESDAY, 1, timetable("B"), feed(A=999, B=2))
    write_downloads(downloads, MONDAY, 2, timetable("C"), feed(B=999, C=3))
    # Deliberately truncate network 2's Tuesday timetable to make it unreadable.
    write_downloads(downloads, TUESDAY, 2, timetable("D")[:-9], feed(C=4, D=999))
    assert call("prepare", "--downloads", downloads, *date_args) == 0
    expected = [
        (MONDAY, "A", 1),
        (TUESDAY, "B", 2),
        (MONDAY, "C", 3),
        (TUESDAY, "C", 4),
    ]
    for command in (
        ["gold", "--mode", "build"],
        ["backfill", "--downloads", downloads],
    ):
        assert call(*command, *date_args) == 0
        assert_rows_equal(
            lake.fact().read().select("date", "trip_id", "trip_delay"), expected
        )
    assert call("gold", "--mode", "build", "--day", MONDAY) == 0
    assert_rows_equal(lake.gold("dim_trips").read().select("trip_id"), [("B",), ("C",)])
    assert_rows_equal(lake.gold("train_delay").read(), [("R", 3.0)])


def test_day_without_input_fails_and_leaves_gold_unchanged(
    call, lake, tmp_path, caplog
):
    def list_gold_files():
        return sorted(Path(lake.root, "gold").rglob("*.parquet"))

    downloads = tmp_path / "downloads"
    write_downloads(downloads, TUESDAY, 1, timetable("A"), feed(A=60))
    for command in ("load-timetable", "load-feed"):
        assert (
            call(
                command, "--downloads", downloads, "--day", MONDAY, "--until", WEDNESDAY
            )
            == 0
        )
    assert call("gold", "--day", MONDAY, "--until", WEDNESDAY) == 3
    assert (
        f"no timetable is loaded for {MONDAY}; no feed is loaded for {WEDNESDAY}"
        in caplog.text
    )
    assert_rows_equal(lake.gold("train_delay").read(), [("R", 60.0)])
    files_before = list_gold_files()
    assert call("gold", "--day", WEDNESDAY) == 3 and list_gold_files() == files_before

    write_downloads(downloads, WEDNESDAY, 1, timetable("A"), feed())
    assert call("load-feed", "--downloads", downloads, "--day", WEDNESDAY) == 0
    assert call("gold", "--day", WEDNESDAY) == 0
    assert lake.gold("train_delay").read().isEmpty() and lake.fact().read().count() == 1
    assert call("report", "cancellation_rates") == 3


def test_archive_member_is_saved_byte_for_byte(call, tmp_path):
    text = "\ufeffnote\r\n\nno last line end"
    write_downloads(
        tmp_path / "downloads",
        MONDAY,
        7,
        timetable("A", **{"sub/à lire": text}),
        feed(),
    )
    assert (
        call(
            "load-other-tables", "--downloads", tmp_path / "downloads", "--day", MONDAY
        )
        == 0
    )
    assert (
        call(
            "member",
            "sub/à lire.txt",
            "--network",
            7,
            "--day",
            MONDAY,
            "--save",
            tmp_path / "saved",
        )
        == 0
    )
    assert (tmp_path / "saved").read_bytes() == text.encode()
    assert call("member", "à lire.txt", "--network", 7, "--day", MONDAY) == 3
    assert call("member", "trips.txt", "--network", 7, "--day", TUESDAY) == 3


@pytest.mark.parametrize(
    "command",
    [
        "gold",
        "ranking",
        "rewrite-fact",
        "change-log",
        "planned-calls",
        "export",
        "final-calls",
    ],
)
def test_command_requiring_loaded_data_fails_on_empty_lake(call, lake, command):
    assert call(command, "--day", MONDAY) == 3 and not Path(lake.root).exists()


COVERED_COMMANDS = {
    "prepare",
    "gold",
    "test",
    "report",
    "table",
    "member",
    "ranking",
    "rewrite-fact",
    "final-calls",
}


@pytest.mark.parametrize("command", sorted(set(COMMANDS) - COVERED_COMMANDS))
def test_command_runs_on_empty_lake(call, odd_dir, command):
    assert (
        call(
            command, "--input", odd_dir, "--day", "2026-10-13", "--until", "2026-10-14"
        )
        == 0
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["load-feed", "--input", "unread", "--day", "2026-08-03"],
        ["load-feed", "--day", "2026-10-13"],
        ["gold", "--day", "2026-10-13", "--until", "2026-10-12"],
        ["report", "no_such_report"],
        ["test"],
    ],
)
def test_usage_error_exits_with_code_2(call, arguments):
    with pytest.raises(SystemExit) as exc_info:
        call(*arguments)
    assert exc_info.value.code == 2


@pytest.mark.parametrize("command", ["load-feed", "stream-feeds", "stream-timetables"])
def test_rejects_files_outside_date_partitions(call, tmp_path, command):
    (tmp_path / "feed.pb").write_bytes(feed(A=0))
    with pytest.raises(SystemExit) as exc_info:
        call(command, "--downloads", tmp_path, "--day", MONDAY)
    assert exc_info.value.code == 2


def test_object_store_settings_load_from_environment():
    # The endpoint and credentials are dummy test values.
    dummy_env = {
        "ENDPOINT": "http://store.example:9000",
        "ACCESS_KEY": "made-up-id",
        "SECRET_KEY": "made-up-secret",
    }
    settings = Settings.from_environment(
        {f"RAILTEMPO_S3_{name}": value for name, value in dummy_env.items()}
    )
    conf = settings.object_store_conf()
    assert conf["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "made-up" not in repr(settings)
    assert Settings.from_environment({}).object_store_conf() == {}
