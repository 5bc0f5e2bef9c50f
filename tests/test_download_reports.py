"""Check that reports built from archives and feeds match a pure-Python reference implementation."""

import hashlib
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean

from railtempo.jobs.backfill import daily_backfill
from railtempo.jobs.bronze import bronze_landing
from railtempo.jobs.daily import (
    data_preparation,
    feed_daily_load,
    feed_decode,
    timetable_daily_load,
)
from railtempo.jobs.days import FIRST_DAY, day_range
from railtempo.jobs.gated_gold import input_gated_gold
from railtempo.jobs.refresh import one_shot_refresh
from railtempo.jobs.route_tables import dq_gated_publish, route_history, routes_upsert
from railtempo.plans.downloads.archives import (
    gtfs_member_tables,
    gtfs_rejected_values,
    gtfs_schema_inference,
    gtfs_stop_times_scan,
)
from railtempo.plans.downloads.changes import timetable_trip_changes
from railtempo.plans.downloads.feeds import fact_asof_timetable, feed_blob_audit
from railtempo.plans.downloads.health import download_health
from railtempo.schemas import GTFS_TABLES
from railtempo.sources.feed import flatten_entities
from railtempo.streaming.downloads import feed_stream, stream_timetable_refresh
from tests.support import plain
from tests.support.build import EPOCH
from tests.support.compare import assert_rows_equal
from tests.support.plain import (
    daily,
    group_by,
    readable_archives,
    readable_blobs,
    read_typed_records,
)

TRIP = 0
ARRIVAL_TIME = 4
ARRIVAL_DELAY = 5
TAKEN = 6


def network_of(download):
    return download["network_id"]


def day_of(download):
    return download["run_date"]


def routes_by_trip(archives):
    trips = group_by(
        (trip for archive in archives for trip in read_typed_records(archive, "trips")),
        lambda trip: trip["trip_id"],
    )
    return {
        trip_id: [trip["route_id"] for trip in rows] for trip_id, rows in trips.items()
    }


def fact_rows(archives, blobs):
    routes = routes_by_trip(archives)
    return [
        (
            update[TRIP],
            route,
            update[ARRIVAL_TIME],
            update[ARRIVAL_DELAY],
            update[TAKEN],
            day_of(blob),
        )
        for blob in blobs
        for update in blob["updates"]
        for route in routes.get(update[TRIP], [])
    ]


def deduplicate_route_names(routes):
    """Map each route ID to its (short, long) names, resolving duplicates by greatest long name, then short name."""
    sorted_routes = sorted(
        routes,
        key=lambda r: [
            (r[n] is not None, r[n]) for n in ("route_long_name", "route_short_name")
        ],
    )
    return {
        r["route_id"]: (r["route_short_name"], r["route_long_name"])
        for r in sorted_routes
        if r["route_id"] is not None
    }


def test_bronze_landing_matches_source_sizes_and_checksums(spark, data_dir):
    objects = [
        (blob, "continue", "trip_update.pb", blob["content"])
        for blob in daily(readable_blobs(data_dir))
    ]
    for archive in daily(readable_archives(data_dir)):
        objects.append((archive, "raw", "gtfs.zip", archive["content"]))
        objects += [
            (archive, "theory", name, content)
            for name, content in archive["files"].items()
        ]
    expected = [
        (
            network_of(download),
            day_of(download),
            source,
            name,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        for download, source, name, content in objects
    ]
    assert_rows_equal(bronze_landing(spark, data_dir), expected)


def test_timetable_load_reports_row_counts(spark, data_dir):
    expected = []
    for day, archives in group_by(
        daily(readable_archives(data_dir), FIRST_DAY), day_of
    ).items():
        for table in GTFS_TABLES:
            if row_counts := [
                len(read_typed_records(archive, table))
                for archive in archives
                if table in archive["tables"]
            ]:
                expected.append((day, table, len(row_counts), sum(row_counts)))
    assert_rows_equal(timetable_daily_load(spark, data_dir), expected)


def test_feed_load_decodes_latest_blob_per_day(spark, data_dir):
    blobs = daily(readable_blobs(data_dir), FIRST_DAY)
    assert_rows_equal(
        feed_daily_load(spark, data_dir),
        [(*row, day_of(blob)) for blob in blobs for row in blob["updates"]],
    )


def test_preparation_joins_updates_to_same_day_trips(spark, data_dir):
    archives = group_by(daily(readable_archives(data_dir)), day_of)
    blobs = group_by(daily(readable_blobs(data_dir), FIRST_DAY), day_of)
    expected = [
        row for day in blobs for row in fact_rows(archives.get(day, []), blobs[day])
    ]
    assert_rows_equal(data_preparation(spark, data_dir), expected)


def test_gated_gold_builds_each_day_from_effective_timetable(spark, data_dir):
    archives, blobs = (
        daily(read(data_dir), FIRST_DAY) for read in (readable_archives, readable_blobs)
    )
    downloads = [
        row
        for table in ("timetable_archives", "feed_blobs")
        for row in plain.read_table_rows(data_dir, table)
    ]
    effective_archives = {}
    published = (None, 0)
    expected = []
    for day in day_range(FIRST_DAY, max(map(day_of, downloads))):
        for archive in (archive for archive in archives if day_of(archive) == day):
            if "trips" in map(plain.table_of, plain.unzip(archive["content"])):
                effective_archives[network_of(archive)] = archive
        feeds = [blob for blob in blobs if day_of(blob) == day]
        status, fact = "built" if feeds else "no_feed", fact_rows(
            list(effective_archives.values()), feeds
        )
        if effective_archives and feeds:
            published = day, len({row[1] for row in fact if row[2]})
        expected.append(
            (
                day,
                status if effective_archives else "no_timetable",
                len(fact),
                *published,
            )
        )
    assert_rows_equal(input_gated_gold(spark, data_dir), expected)


def test_refresh_publishes_latest_complete_day(spark, data_dir):
    archives, blobs = (
        group_by(daily(read(data_dir)), day_of)
        for read in (readable_archives, readable_blobs)
    )
    day = max(archives.keys() & blobs.keys())
    by_trip = group_by(
        (row for row in fact_rows(archives[day], blobs[day]) if row[2]),
        lambda row: row[0],
    )
    final_arrivals = [
        row
        for rows in by_trip.values()
        for row in rows
        if row[2] == max(other[2] for other in rows)
    ]
    expected = [
        (route, fmean(row[3] for row in rows))
        for route, rows in group_by(final_arrivals, lambda row: row[1]).items()
    ]
    assert_rows_equal(one_shot_refresh(spark, data_dir), expected)


def test_backfill_reports_every_day(spark, data_dir):
    stored = group_by(plain.read_table_rows(data_dir, "trip_updates"), day_of)
    fetched = group_by(daily(readable_blobs(data_dir)), day_of)
    trip_counts = Counter(
        trip["trip_id"] for trip in plain.read_table_rows(data_dir, "trips")
    )
    expected = []
    for day in day_range(
        FIRST_DAY,
        max(*stored, *map(day_of, plain.read_table_rows(data_dir, "feed_blobs"))),
    ):
        if day in fetched:
            status = "replaced" if day in stored else "added"
            rows = [
                (update[TRIP], update[ARRIVAL_DELAY])
                for blob in fetched[day]
                for update in blob["updates"]
            ]
        else:
            status = "kept" if day in stored else "missing"
            rows = [
                (row["trip_id"], row["arrival_delay"]) for row in stored.get(day, [])
            ]
        joined_count = sum(trip_counts[trip] for trip, _ in rows)
        total_delay = sum(trip_counts[trip] * delay for trip, delay in rows)
        expected.append((day, status, len(rows), joined_count, total_delay))
    assert_rows_equal(daily_backfill(spark, data_dir), expected)


def test_members_are_classified_as_known_skipped_or_missing(spark, data_dir):
    expected = []
    for archive in readable_archives(data_dir):
        for name in archive["files"]:
            table = plain.table_of(name)
            expected.append(
                (
                    archive["id"],
                    table,
                    name,
                    "known" if table in GTFS_TABLES else "skipped",
                )
            )
        expected += [
            (archive["id"], table, None, "missing")
            for table in GTFS_TABLES.keys() - archive["tables"].keys()
        ]
    assert_rows_equal(gtfs_member_tables(spark, data_dir), expected)


def test_stop_times_columns_are_resolved_by_header_name(spark, data_dir):
    archives = readable_archives(data_dir)
    expected = [
        (archive["id"], *row.values())
        for archive in archives
        for row in read_typed_records(archive, "stop_times")
    ]
    assert_rows_equal(gtfs_stop_times_scan(spark, data_dir), expected)


def test_values_that_fail_to_cast_are_rejected(spark, data_dir):
    rejected = Counter(
        (archive["id"], table, column.name, text)
        for archive in readable_archives(data_dir)
        for table, schema in GTFS_TABLES.items()
        for row in plain.read_text_records(archive, table)
        for column in schema
        if (text := row.get(column.name))
        and plain.fit(text, column.dataType.simpleString()) is None
    )
    assert rejected
    assert_rows_equal(
        gtfs_rejected_values(spark, data_dir),
        [(*key, count) for key, count in rejected.items()],
    )


def test_schema_inference_reports_types_and_drift(spark, data_dir):
    def infer_type(values):
        compatible_types = (
            dtype
            for dtype in ("bigint", "double")
            if all(plain.fit(text, dtype) is not None for text in values)
        )
        return next(compatible_types, "string") if values else "string"

    expected, latest_schemas = [], {}
    for archive in daily(readable_archives(data_dir)):
        for table in GTFS_TABLES.keys() & archive["tables"].keys():
            header, *rows = plain.parse_csv_rows(archive["tables"][table])
            dtypes = [
                infer_type([row[i] for row in rows[:10_000] if row[i:] and row[i]])
                for i in range(len(header))
            ]
            previous_schema = latest_schemas.get((network_of(archive), table), {})
            for position, (name, dtype) in enumerate(zip(header, dtypes), 1):
                expected.append(
                    (
                        network_of(archive),
                        day_of(archive),
                        table,
                        position,
                        name,
                        dtype,
                        previous_schema.get(name),
                    )
                )
            latest_schemas[network_of(archive), table] = {
                name: dtypes[header.index(name)] for name in header
            }
    assert_rows_equal(gtfs_schema_inference(spark, data_dir), expected)


def test_blob_audit(spark, data_dir):
    expected, seen = [], set()
    for blob in sorted(
        plain.read_table_rows(data_dir, "feed_blobs"),
        key=lambda row: (row["fetched_at"], row["blob_id"]),
    ):
        feed = plain.decode(blob["content"])
        feed_stats = (None,) * 4
        if feed:
            generated_at = (
                EPOCH + timedelta(seconds=feed["stamp"]) if feed["stamp"] else None
            )
            feed_stats = (
                generated_at,
                feed["entities"],
                feed["trip_entities"],
                len(feed["updates"]),
            )
        dedup_key = network_of(blob), blob["content"]
        expected.append(
            (
                blob["blob_id"],
                len(blob["content"]),
                feed is not None,
                *feed_stats,
                dedup_key in seen,
            )
        )
        seen.add(dedup_key)
    assert_rows_equal(feed_blob_audit(spark, data_dir), expected)


def test_publishes_only_days_that_pass_quality_checks(spark, data_dir):
    expected, published_day = [], None
    for day, archives in group_by(daily(readable_archives(data_dir)), day_of).items():
        routes = [
            route
            for archive in archives
            for route in read_typed_records(archive, "routes")
        ]
        id_counts = Counter(route["route_id"] for route in routes)
        duplicate_count = sum(
            count > 1 for route_id, count in id_counts.items() if route_id is not None
        )
        violations = (
            duplicate_count,
            id_counts[None],
            sum(route["route_long_name"] is None for route in routes),
        )
        published_day = published_day if any(violations) else day
        expected.append(
            (day, len(routes), *violations, not any(violations), published_day)
        )
    assert_rows_equal(dq_gated_publish(spark, data_dir), expected)


def test_routes_upsert_keeps_latest_names(spark, data_dir):
    initial = deduplicate_route_names(plain.read_table_rows(data_dir, "routes"))
    merged = {route_id: (names, None) for route_id, names in initial.items()}
    for day, archives in group_by(daily(readable_archives(data_dir)), day_of).items():
        incoming = deduplicate_route_names(
            [
                route
                for archive in archives
                for route in read_typed_records(archive, "routes")
            ]
        )
        merged.update({route_id: (names, day) for route_id, names in incoming.items()})
    expected = [
        (
            key,
            *names,
            day,
            (
                "inserted"
                if key not in initial
                else "unchanged" if initial[key] == names else "updated"
            ),
        )
        for key, (names, day) in merged.items()
    ]
    assert_rows_equal(routes_upsert(spark, data_dir), expected)


def test_route_history_tracks_validity_intervals(spark, data_dir):
    expected = []
    exports = [
        archive
        for archive in daily(readable_archives(data_dir))
        if "routes" in archive["tables"]
    ]
    for network, archives in group_by(exports, network_of).items():
        days = [*map(day_of, archives), None]
        snapshots = [
            deduplicate_route_names(read_typed_records(archive, "routes"))
            for archive in archives
        ]
        for route_id in set().union(*snapshots):
            for names, indices in groupby(
                range(len(snapshots)), lambda i: snapshots[i].get(route_id)
            ):
                if names:
                    indices = list(indices)
                    expected.append(
                        (
                            network,
                            route_id,
                            days[indices[0]],
                            days[indices[-1] + 1],
                            *names,
                        )
                    )
    assert_rows_equal(route_history(spark, data_dir), expected)


def test_trip_changes_between_exports(spark, data_dir):
    def get_trip_versions(archive):
        stop_times = group_by(
            read_typed_records(archive, "stop_times"), lambda row: row["trip_id"]
        )
        return {
            trip: (
                set(routes),
                {
                    (r["stop_id"], r["arrival_time"], r["departure_time"])
                    for r in stop_times.get(trip, [])
                },
            )
            for trip, routes in routes_by_trip([archive]).items()
            if trip is not None
        }

    def classify_change(old, new):
        if old is None or new is None:
            return "added" if old is None else "removed"
        return (
            "retimed"
            if old[0] == new[0]
            else "rerouted" if old[1] == new[1] else "both"
        )

    expected = []
    for network, archives in group_by(
        daily(readable_archives(data_dir)), network_of
    ).items():
        for before, after in pairwise(archives):
            old, new = get_trip_versions(before), get_trip_versions(after)
            changed_trips = [
                trip
                for trip in old.keys() | new.keys()
                if old.get(trip) != new.get(trip)
            ]
            expected += [
                (
                    network,
                    day_of(after),
                    t,
                    day_of(before),
                    classify_change(old.get(t), new.get(t)),
                )
                for t in changed_trips
            ]
    assert_rows_equal(timetable_trip_changes(spark, data_dir), expected)


def test_asof_join_matches_feeds_to_effective_timetable(spark, data_dir):
    expected = []
    exports = group_by(daily(readable_archives(data_dir)), network_of)
    for blob in daily(readable_blobs(data_dir)):
        effective_archives = [
            archive
            for archive in exports.get(network_of(blob), [])
            if day_of(archive) <= day_of(blob)
        ][-1:]
        for route, rows in group_by(
            fact_rows(effective_archives, [blob]), lambda row: row[1]
        ).items():
            mean_delay = fmean(row[3] for row in rows)
            expected.append(
                (
                    network_of(blob),
                    day_of(blob),
                    route,
                    day_of(effective_archives[0]),
                    len(rows),
                    mean_delay,
                )
            )
    assert_rows_equal(fact_asof_timetable(spark, data_dir), expected)


def test_feed_stream_ingests_every_readable_blob(spark, data_dir):
    expected = [
        (blob["id"], *row, day_of(blob))
        for blob in readable_blobs(data_dir)
        for row in blob["updates"]
    ]
    assert_rows_equal(feed_stream(spark, data_dir), expected)


def test_timetable_stream_keeps_latest_trips_per_network(spark, data_dir):
    archives_with_trips = (
        archive
        for archive in readable_archives(data_dir)
        if "trips" in archive["tables"]
    )
    latest_archives = {
        network_of(archive): archive for archive in daily(archives_with_trips)
    }
    expected = [
        (
            network,
            day_of(archive),
            trip["trip_id"],
            trip["route_id"],
            trip["direction_id"],
        )
        for network, archive in latest_archives.items()
        for trip in read_typed_records(archive, "trips")
    ]
    assert_rows_equal(stream_timetable_refresh(spark, data_dir), expected)


def test_decoded_entities_flatten_to_stop_updates(spark, data_dir):
    blobs = daily(readable_blobs(data_dir))
    entities = feed_decode(spark, data_dir)
    assert min(map(day_of, blobs)) < FIRST_DAY
    assert entities.count() == sum(blob["entities"] for blob in blobs)
    expected = [(*update, day_of(blob)) for blob in blobs for update in blob["updates"]]
    assert_rows_equal(flatten_entities(entities, "run_date"), expected)


def test_download_health(spark, data_dir):
    def group_by_network_day(downloads):
        return group_by(
            downloads, lambda download: (network_of(download), day_of(download))
        )

    archives, blobs = (
        group_by_network_day(plain.read_table_rows(data_dir, table))
        for table in ("timetable_archives", "feed_blobs")
    )
    valid_archives = group_by_network_day(readable_archives(data_dir))
    valid_blobs = group_by_network_day(readable_blobs(data_dir))
    download_keys = sorted(archives.keys() | blobs.keys())
    expected = []
    for network, keys in group_by(download_keys, lambda key: key[0]).items():
        for day in day_range(keys[0][1], max(day for _, day in download_keys)):
            counts = [
                len(table.get((network, day), []))
                for table in (archives, valid_archives, blobs, valid_blobs)
            ]
            ages = [
                (day - run_date).days
                for network_id, run_date in valid_archives
                if network_id == network and run_date <= day
            ]
            feed_stats = None, None
            for blob in daily(valid_blobs.get((network, day), [])):
                lag = int((blob["fetched_at"] - EPOCH).total_seconds() - blob["stamp"])
                feed_stats = len(blob["updates"]), lag if blob["stamp"] else None
            expected.append(
                (network, day, *counts, min(ages, default=None), *feed_stats)
            )
    assert_rows_equal(download_health(spark, data_dir), expected)
