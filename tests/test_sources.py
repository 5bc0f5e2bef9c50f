"""Test archive and feed parsing. All corrupt and edge-case inputs are synthetic."""

import csv
import hashlib
import io
import random
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from railtempo.sources.archives import check_archives, unpack
from railtempo.sources.feed import (
    check_blobs,
    decode_entities,
    flatten_entities,
    read_stop_updates,
)
from railtempo.sources.members import parse_table, read_member
from tests.conftest import settings
from tests.support.build import (
    EPOCH,
    MONDAY,
    make_download,
    entity,
    field,
    make_dataframe,
    header,
    encode_stop_update,
    unix_time,
    make_zip,
)
from tests.support.compare import assert_rows_equal


def archives(spark, *contents):
    return make_dataframe(
        spark,
        "timetable_archives",
        [make_download(i, 1, MONDAY, content) for i, content in enumerate(contents)],
    )


def blobs(spark, *contents):
    return make_dataframe(
        spark,
        "feed_blobs",
        [make_download(i, 1, MONDAY, content) for i, content in enumerate(contents)],
    )


def test_arbitrary_text_round_trips_through_csv_zip_and_chunking(spark):
    rng = random.Random(5)
    rows = [
        ["".join(rng.choices('ab ,"\\é🚆\t#', k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(500)
    ]
    contents = []
    for quoting, line_end in [(csv.QUOTE_MINIMAL, "\n"), (csv.QUOTE_ALL, "\r\n")]:
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerows([["zone_id", "stop_name", "stop_id"], *rows])
        contents.append(buffer.getvalue().encode("utf-8-sig"))
    archives_df = archives(
        spark, *(make_zip({"in/stops.txt": content}) for content in contents)
    )
    chunks_df = unpack(archives_df, "archive_id", piece_bytes=200)

    parsed_df = parse_table(chunks_df, "stops").select(
        "zone_id", "stop_name", "stop_id"
    )
    assert_rows_equal(parsed_df, [[value or None for value in row] for row in rows] * 2)
    first_archive_chunks = chunks_df.filter("archive_id = 0").orderBy("part").collect()
    assert (
        len(first_archive_chunks) > 20
        and b"".join(chunk.content for chunk in first_archive_chunks) == contents[0]
    )
    assert first_archive_chunks[0].sha256 == hashlib.sha256(contents[0]).hexdigest()


def test_malformed_csv_rows_are_not_dropped(spark):
    text = "\nstop_sequence,trip_id,trip_id,arrival_time\n"
    text += '\n1,007,other,25:10:00,surplus\n 2\n2147483648,""\r\n\r\n,,,'
    stop_times_df = read_member(
        archives(spark, make_zip({"stop_times.txt": text})), "stop_times"
    )
    expected = [(1, "007", "25:10:00", None)] + [(None, None, None, None)] * 3
    assert_rows_equal(
        stop_times_df.select("stop_sequence", "trip_id", "arrival_time", "stop_id"),
        expected,
    )


def test_long_quoted_value_is_not_truncated(spark):
    text = 'route_desc,route_id\n"' + 'a, ""b"" ' * 50_000 + '",R\n'
    routes_df = read_member(archives(spark, make_zip({"routes.txt": text})), "routes")
    assert_rows_equal(
        routes_df.select("route_id", "route_desc"), [("R", 'a, "b" ' * 50_000)]
    )


def test_only_intact_archives_pass_validation(spark):
    valid_zip = make_zip(
        {"trips.txt": "trip_id\nA\n", "notes.txt": "intact"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        make_zip({}),
        valid_zip[:-5],
        valid_zip.replace(b"intact", b"broken"),
        b"",
        b"<html>",
    ]
    checked_df = check_archives(archives(spark, *contents))
    assert_rows_equal(
        checked_df.filter(F.isnull("problem")).select("archive_id"), [(0,), (1,)]
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_unset_times_are_null_and_unset_delays_zero(spark, zone):
    # This time falls in the daylight saving gap for Europe/Paris.
    timestamp = datetime(2026, 3, 29, 2, 30)
    epoch_seconds = unix_time(timestamp)
    alert = field(2, field(1, "alert") + field(5, b""))
    stop_updates = (
        encode_stop_update("first", departure=(epoch_seconds, -60)),
        encode_stop_update(None),
        encode_stop_update("last", arrival=(0, 120)),
    )
    content = (
        alert
        + entity("A", *stop_updates)
        + alert
        + entity("no stops")
        + field(9, 1)
        + header(None)
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal(
            read_stop_updates(blobs(spark, content)),
            [
                ("A", "first", timestamp, -60, None, 0, EPOCH),
                ("A", "", None, 0, None, 0, EPOCH),
                ("A", "last", None, 0, None, 120, EPOCH),
            ],
        )


def test_decoding_as_sent_distinguishes_unset_from_zero(spark):
    content = (
        header(7)
        + entity("A", encode_stop_update(None, arrival=(None, 0)))
        + field(2, b"")
    )
    update_entity, empty_entity = (
        decode_entities(blobs(spark, content), as_sent=True)
        .orderBy(F.desc("id"))
        .collect()
    )
    assert update_entity == (
        7,
        "A",
        (("described", None, None), [(None, (None, 0), None, None)]),
    )
    assert empty_entity == (7, "", None)


def test_every_feed_slice_includes_header(spark):
    content = b"".join(
        entity(f"T{n}", encode_stop_update("P", (1, n - 99))) for n in range(200)
    ) + header(86_400)
    updates_df = flatten_entities(
        decode_entities(blobs(spark, content), slice_bytes=100)
    )
    expected = [(f"T{n}", n - 99, datetime(1970, 1, 2)) for n in range(200)]
    assert_rows_equal(
        updates_df.select("trip_id", "arrival_delay", "recuperation_date"), expected
    )


def test_only_intact_feeds_with_header_pass_validation(spark):
    body = entity(b"\xff", encode_stop_update("P", (1, 1)))
    truncated_entity = field(
        2, field(3, field(2, encode_stop_update("P", (1, 1))[:-1]))
    )
    contents = [
        header(1) + body,
        header(None),
        (header(1) + body)[:-1],
        header(1) + truncated_entity,
        body,
        b"",
        b"<html>",
    ]
    assert_rows_equal(
        check_blobs(blobs(spark, *contents))
        .filter(F.isnull("problem"))
        .select("blob_id"),
        [(0,), (1,)],
    )
