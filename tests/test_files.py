"""Check that landed, loaded, exported and compacted data round-trips through storage."""

import csv
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railtempo.jobs import bronze, silver
from railtempo.jobs.compaction import compact_updates
from railtempo.jobs.daily import gtfs_extra_columns, load_other_tables
from railtempo.jobs.export import dropped_rows, export_timetable
from railtempo.jobs.gold import make_source_reader
from railtempo.schemas import GTFS_TABLES
from railtempo.sources.downloads import deduplicate_downloads
from railtempo.sources.feed import check_blobs
from tests.support import plain
from tests.support.build import (
    MONDAY,
    TUESDAY,
    make_download,
    make_dataframe,
    timetable,
    write_tables,
    make_zip,
)
from tests.support.by_hand import arrives
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.stops import INJECTED_FAILURE_MESSAGE, stopping_after


def list_data_files(lake, subdir):
    return set(Path(lake.root, subdir).rglob("*.parquet"))


def test_archive_members_round_trip_byte_for_byte(spark, data_dir):
    expected = [
        (archive["network_id"], archive["run_date"], member, len(content), content)
        for archive in plain.daily(plain.readable_archives(data_dir))
        for member, content in plain.unzip(archive["content"]).items()
        if not member.endswith("/")
    ]
    assert_rows_equal(bronze.bronze_member_readback(spark, data_dir), expected)


def test_chunked_member_is_reassembled_and_corrupt_chunk_is_detected(spark, lake):
    # Use synthetic random bytes so the content is not valid text.
    members = {"noise": random.Random(1).randbytes(3 << 20), "empty": b""}
    bronze.land_archives(
        lake,
        make_dataframe(
            spark,
            "timetable_archives",
            [make_download(1, 1, MONDAY, make_zip(members))],
        ),
        [MONDAY],
    )
    assert_rows_equal(
        bronze.reassemble_members(lake.members().read()).select("member", "content"),
        members.items(),
    )

    def read_digests():
        return dict(
            bronze.list_stored_objects(lake)
            .filter("source = 'theory'")
            .select("member", "sha256")
            .collect()
        )

    assert read_digests() == {
        name: hashlib.sha256(content).hexdigest() for name, content in members.items()
    }
    corrupted = F.when(
        F.col("part") == 2, F.overlay("content", F.lit(b"??"), 5)
    ).otherwise(F.col("content"))
    lake.members().replace_partitions(
        lake.members().read().withColumn("content", corrupted)
    )
    assert read_digests()["noise"] is None


def test_landing_writes_only_changed_partitions_and_deduplicates_without_content(
    spark, lake
):
    def land_and_get_changed_partitions(*rows):
        files_before = list_data_files(lake, "bronze")
        downloads = [
            make_download(archive_id, network, MONDAY, timetable(str(archive_id)))
            for archive_id, network in rows
        ]
        bronze.land_archives(
            lake, make_dataframe(spark, "timetable_archives", downloads), [MONDAY]
        )
        return {
            (file.parts[-5], file.parts[-3])
            for file in list_data_files(lake, "bronze") ^ files_before
        }

    group_5_network = 5 * bronze.NETWORKS_PER_GROUP
    land_and_get_changed_partitions((1, 1), (2, group_5_network))
    assert land_and_get_changed_partitions((3, group_5_network)) == {
        ("raw", "network_group=5"),
        ("theory", "network_group=5"),
    }
    assert land_and_get_changed_partitions(
        (2, group_5_network), (3, group_5_network)
    ) == {("theory", "network_group=5")}
    assert (
        "content"
        not in deduplicate_downloads(
            check_blobs(make_dataframe(spark, "feed_blobs", [])), "blob_id"
        ).columns
    )


def test_undeclared_columns_are_preserved_in_silver(spark, tmp_path):
    stop_times = '\ufeff"bay",trip_id,,bay,stop_sequence,Trip_id\r\n 007,T,x,y,3,"a,""b"""\r\n,,,,x,t\n9\n'
    archives = [
        make_download(1, 1, MONDAY, timetable("A")),
        make_download(2, 1, TUESDAY, timetable("A", stop_times=stop_times)),
    ]
    values = [("T", 3, "bay", " 007"), ("T", 3, "Trip_id", 'a,"b"')]
    values += [(None, None, "Trip_id", "t"), (None, None, "bay", "9")]
    result = gtfs_extra_columns(
        spark, write_tables(tmp_path, timetable_archives=archives)
    )
    assert_rows_equal(result, [(1, TUESDAY, "stop_times", *row) for row in values])


def test_other_members_load_as_typed_tables_across_networks(spark, lake):
    long_csv = "n\n" + "1\n" * 10_000 + "late text\n2\n"
    irregular_header_csv = "a,A,row_no,b.`c,a,\n1,x,5,2.5,no,no\n\n,,,\n"
    first_zip = make_zip(
        {"../x y.txt": irregular_header_csv, "many.txt": long_csv, "logo": b"\xff\n1\n"}
    )
    second_zip = make_zip(
        {
            "in/x y.txt": "b.`c,a,none\r\n3,9223372036854775808,\r\n",
            "empty.txt": "",
            "trips.txt": "q\n1\n",
        }
    )
    downloads = make_dataframe(
        spark,
        "timetable_archives",
        [
            make_download(1, 1, MONDAY, first_zip),
            make_download(2, 2, TUESDAY, second_zip),
        ],
    )
    load_other_tables(lake, downloads, [MONDAY, TUESDAY])

    tables = silver.other_tables(lake)
    expected = [
        (1, MONDAY, "x y", 1, "a", "double", None, 1.0, None),
        (1, MONDAY, "x y", 1, "A", "string", None, None, "x"),
        (1, MONDAY, "x y", 1, "row_no", "bigint", 5, None, None),
        (1, MONDAY, "x y", 1, "b.`c", "double", None, 2.5, None),
        (2, TUESDAY, "x y", 1, "b.`c", "double", None, 3.0, None),
        (2, TUESDAY, "x y", 1, "a", "double", None, 2.0**63, None),
        *(
            (1, MONDAY, "many", row, "n", "bigint", 1, None, None)
            for row in range(1, 10_001)
        ),
        (1, MONDAY, "many", 10_002, "n", "bigint", 2, None, None),
    ]
    assert_rows_equal(tables.values(), expected)
    assert tables.read("x y").count() == 3 and tables.read("empty").isEmpty()
    [table_dir] = Path(tables.path).glob("many-*")
    assert str(pq.read_table(table_dir).schema.field("n").type) == "int64"


def test_export_writes_valid_csv_and_quarantines_dropped_rows(spark, lake, tmp_path):
    name = 'Hall, "old"\r\nwing\n'
    stops = [
        {
            "stop_id": "A",
            "stop_name": name,
            "stop_lat": 1 / 3,
            "stop_lon": float("nan"),
            "parent_station": "gone",
        }
    ]
    stops += [{"stop_id": "A", "stop_name": ""}, {"stop_id": ""}]
    stops += [{"stop_id": stop, "parent_station": "A"} for stop in "BCDE"]
    input_dir = write_tables(
        tmp_path / "tables",
        routes=[{"route_id": "R"}, {"route_id": "Q", "agency_id": "gone"}],
        calendar_dates=[{"service_id": "S", "date": MONDAY, "exception_type": 1}] * 2,
        stops=stops,
        trips=[
            {"trip_id": trip, "route_id": route, "service_id": "S"}
            for trip, route in ("TR", "UQ")
        ],
        stop_times=[
            {"trip_id": trip, "stop_sequence": 1, "stop_id": "A"} for trip in "TU"
        ],
    )
    expected = [
        ("routes.txt", "R,,,,,,,,"),
        ("calendar_dates.txt", "S,20261026,1"),
        ("stops.txt", 'A,"Hall, ""old""\r\nwing\n",,0.333333,,,,,'),
        *(("stops.txt", f"{stop},,,,,,,,A") for stop in "BCDE"),
        ("trips.txt", "R,S,T,,,,"),
        ("stop_times.txt", "T,,,A,1,,,,"),
    ]
    for rows_per_file in (1, 2):
        assert_rows_equal(
            export_timetable(lake, make_source_reader(spark, input_dir), rows_per_file),
            expected,
        )
    dropped = [
        ("routes", "unknown_agency_id"),
        ("trips", "unknown_route_id"),
        ("stop_times", "unknown_trip_id"),
    ]
    dropped += [
        ("calendar_dates", "repeated_key"),
        ("stops", "repeated_key"),
        ("stops", "null_stop_id"),
    ]
    assert_rows_equal(dropped_rows(lake).read().drop("line"), dropped)

    names = []
    for table, schema in GTFS_TABLES.items():
        assert (
            files := list(Path(lake.root, "export/gtfs", f"{table}.txt").glob("part-*"))
        )
        for file in files:
            header, *rows = csv.reader(
                file.read_bytes().decode().splitlines(keepends=True)
            )
            assert header == schema.names
            names += [row[1] for row in rows]
    assert name in names and len(names) == len(expected)


def test_compaction_keeps_all_rows_readable_when_interrupted(spark, lake):
    table = lake.trip_updates()
    monday_updates = [
        arrives("T", "A", arrival_time, 7, f"0{hour}:00")
        for hour in range(4)
        for arrival_time in (None, "09:00", "09:00")
    ]
    updates = make_dataframe(
        spark, "trip_updates", [*monday_updates, arrives("T", "A", None, day=TUESDAY)]
    )
    for write_count in range(1, 8):
        table.replace_partitions(updates.repartition(4), clustered=True)
        with pytest.raises(
            RuntimeError, match=INJECTED_FAILURE_MESSAGE
        ), stopping_after(lake, write_count):
            table.compact([MONDAY])
        if write_count == 3:
            # Simulate what a reader sees partway through overwriting the day's partition.
            table.empty_partition(f"run_date={MONDAY}")
        assert_rows_equal(table.read(), collect_rows(updates))

    table.replace_partitions(updates.repartition(4), clustered=True)
    untouched_files = list_data_files(lake, f"silver/trip_updates/run_date={TUESDAY}")
    assert_rows_equal(
        compact_updates(lake).drop("bytes_after"),
        [(MONDAY, 12, 4, 8, 84, 4, 1), (TUESDAY, 1, 1, 0, 0, 1, 1)],
    )
    compacted_files = list_data_files(lake, "silver")
    assert untouched_files < compacted_files and not list_data_files(
        lake, "silver/trip_updates.compacting/days"
    )
    compact_updates(lake)
    assert list_data_files(lake, "silver") == compacted_files
    assert_rows_equal(table.read(), collect_rows(updates))
