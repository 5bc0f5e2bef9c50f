"""Run all conformance checks and aggregate the findings per publisher."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.operators.parallel import side_by_side
from railtempo.plans.conformance import (
    agreement_rules,
    feed_rules,
    field_rules,
    file_rules,
    geometry_rules,
    network_rules,
    trip_rules,
)
from railtempo.plans.conformance.findings import DOWNLOAD_ID, union_findings
from railtempo.plans.conformance.opened import open_archives, decode_blobs
from railtempo.plans.conformance.row_rules import ROW_RULES, check_rows
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize

NO_FINDINGS = "no_findings"

_ARCHIVE_CHECKS = (
    trip_rules.check_trips,
    file_rules.check_files,
    file_rules.check_headers,
    file_rules.check_lines,
    file_rules.check_composite_keys,
    field_rules.check_values,
    field_rules.check_ids,
    network_rules.check_publishers,
    network_rules.check_services,
)
# These checks run only if at least one archive contains the corresponding file.
_FILE_CHECKS = {
    "routes": [network_rules.check_route_names],
    "stops": [network_rules.check_stations],
    "transfers": [network_rules.check_transfers],
    "pathways": [network_rules.check_pathways, geometry_rules.check_platform_access],
    "shapes": [trip_rules.check_shapes, geometry_rules.check_stops_on_shapes],
    "frequencies": [trip_rules.check_frequencies],
    "timeframes": [trip_rules.check_timeframes],
    "translations": [network_rules.check_translations],
}
_FEED_CHECKS = (
    feed_rules.check_headers,
    feed_rules.check_succession,
    feed_rules.check_entities,
    feed_rules.check_repeats,
    feed_rules.check_descriptors,
    feed_rules.check_trip_updates,
    feed_rules.check_stop_updates,
    feed_rules.check_vehicles,
    feed_rules.check_alerts,
    feed_rules.check_additions,
)
_AGREEMENT_CHECKS = (
    agreement_rules.check_mentions,
    agreement_rules.check_statements,
    agreement_rules.check_running_days,
)

# Tables for which at least one rule needs full rows. Rules on the other tables only need individual values.
_ROW_LEVEL_TABLES = {
    *ROW_RULES,
    *_FILE_CHECKS,
    "agency",
    "calendar_dates",
    "fare_attributes",
    "trips",
}
_FINDING_KEY = ("severity", "rule", "subject")


def _findings_per_download(
    check: Callable[..., DataFrame], *arguments: object
) -> DataFrame:
    findings = check(*arguments).groupBy(DOWNLOAD_ID, *_FINDING_KEY)
    return materialize(
        findings.agg(
            F.sum("occurrences").alias("occurrences"), F.min("example").alias("example")
        )
    )


def _findings_per_publisher(
    source: str, downloads: DataFrame, futures: Iterable[Future]
) -> DataFrame:
    findings = union_findings(*(future.result() for future in futures))
    totals = (
        lookup_join(findings, downloads, DOWNLOAD_ID)
        .groupBy("network_id", *_FINDING_KEY)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct(DOWNLOAD_ID).alias("downloads"),
            F.min("run_date").alias("first_date"),
            F.max(F.struct("run_date", "fetched_at", DOWNLOAD_ID, "example")).alias(
                "latest"
            ),
        )
    )
    download_counts = downloads.groupBy("network_id").agg(
        F.count("*").alias("checked_downloads")
    )
    no_findings_defaults = {
        "severity": "ok",
        "rule": NO_FINDINGS,
        "subject": source,
        "occurrences": 0,
        "downloads": 0,
    }
    return (
        download_counts.join(totals, "network_id", "left")
        .fillna(no_findings_defaults)
        .select(
            "network_id",
            F.lit(source).alias("source"),
            *_FINDING_KEY,
            "occurrences",
            "downloads",
            "checked_downloads",
            "first_date",
            F.col("latest.run_date").alias("last_date"),
            F.col("latest")[DOWNLOAD_ID].alias("last_download_id"),
            "latest.example",
        )
    )


def conformance_by_publisher(archives: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return the occurrence count, number of affected `downloads` and date range per network, source and violated rule.

    All downloads are checked, including superseded ones, and counted in `checked_downloads`. The `example` comes
    from the latest download that violates the rule. A source with no violations gets a single `no_findings` row.
    """
    with side_by_side(archives.sparkSession) as submit:
        submit_check = partial(submit, _findings_per_download)
        archives_future = submit(open_archives, archives, _ROW_LEVEL_TABLES)
        feeds = decode_blobs(blobs)
        feed_futures = [submit_check(check, feeds) for check in _FEED_CHECKS]

        timetables = archives_future.result()
        effective_archives = materialize(
            agreement_rules.match_effective_archives(feeds, timetables)
        )
        feed_futures += [
            submit_check(check, feeds, timetables, effective_archives)
            for check in _AGREEMENT_CHECKS
        ]

        available_tables = timetables.stored_tables
        timetable_futures = [
            *(submit_check(check, timetables) for check in _ARCHIVE_CHECKS),
            *(
                submit_check(check, timetables)
                for table in available_tables
                for check in _FILE_CHECKS.get(table, [])
            ),
            *(
                submit_check(check_rows, timetables, table)
                for table in ROW_RULES
                if table in available_tables
            ),
        ]
        if timetables.zones is not None:
            timetable_futures.append(
                submit_check(geometry_rules.check_zones, timetables)
            )
    timetable_findings = _findings_per_publisher(
        "timetable", timetables.downloads, timetable_futures
    )
    return timetable_findings.union(
        _findings_per_publisher("feed", feeds.downloads, feed_futures)
    )


def gtfs_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and warnings per publisher across all fetched timetables and feeds."""
    return conformance_by_publisher(
        *read_tables(spark, data_dir, "timetable_archives", "feed_blobs")
    )
