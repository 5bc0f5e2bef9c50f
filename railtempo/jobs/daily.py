"""Daily jobs that load the timetable and the feed, and build the delay fact table from both."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.jobs import silver
from railtempo.jobs.bronze import land_archives, land_blobs
from railtempo.jobs.days import FIRST_DAY, validate_days, collect_distinct_days
from railtempo.jobs.gold import run_models
from railtempo.operators.data_tests import summarize
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.models import ROUTE_TESTS, build_delay_fact, build_route_dimension
from railtempo.schemas import BOOLEAN, DATE, LONG, TEXT, struct
from railtempo.sources.loaded import timetable_in_force
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.catalog import create_temp_views
from railtempo.storage.lake import Lake
from railtempo.storage.tables import DailyTable

log = logging.getLogger(__name__)


def load_timetable(lake: Lake, archives: DataFrame, days: Iterable[date]) -> DataFrame:
    """Land the given days' archives, load them into silver, and return the row counts per day and table."""
    days = validate_days(days)
    land_archives(lake, archives, days)
    silver.write_timetable(lake, days)
    return silver.timetable_audit(lake).read(days)


def load_other_tables(
    lake: Lake, archives: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Land the given days' archives, load undeclared members as typed tables, and return their column metadata."""
    land_archives(lake, archives, sorted(set(days)))
    silver.write_other_tables(lake)
    return silver.other_tables(lake).catalog.read().orderBy("table_name", "position")


def load_feed(lake: Lake, blobs: DataFrame, days: Iterable[date]) -> DataFrame:
    """Land the given days' feeds, load them into silver, and return the trip updates."""
    days = validate_days(days)
    land_blobs(lake, blobs, days)
    silver.write_trip_updates(lake, days)
    return lake.silver("trip_updates").read(days)


def load_entities(lake: Lake, blobs: DataFrame, days: Iterable[date]) -> DataFrame:
    """Land the given days' feeds and load their entities, which include cancellations, unlike the trip updates."""
    days = sorted(set(days))
    land_blobs(lake, blobs, days)
    silver.write_feed_entities(lake, days)
    return lake.silver("feed_entities").read(days)


def route_test_audit(lake: Lake) -> DailyTable:
    """Return the audit table of route test results for each day's timetable."""
    schema = struct(run_date=DATE, test_name=TEXT, failures=LONG, passed=BOOLEAN)
    return lake.daily("audit/route_tests", schema)


def _test_routes(lake: Lake, days: Sequence[date]) -> None:
    daily_routes = build_route_dimension(lake.silver("routes").read(days), "run_date")
    audit = route_test_audit(lake)
    audit.replace_days(summarize(daily_routes, ROUTE_TESTS, by=["run_date"]), days)
    for test in (
        audit.read(days)
        .filter(~F.col("passed"))
        .orderBy("run_date", "test_name")
        .collect()
    ):
        log.warning(
            "dim_routes of %s fails %s with %d failures",
            test.run_date,
            test.test_name,
            test.failures,
        )


def _write_dimensions(lake: Lake) -> None:
    """Build the dimensions from the latest timetable in the lake, so that a backfill doesn't roll them back."""
    if lake.exports().days():
        run_models(
            lake,
            partial(timetable_in_force, lake),
            None,
            test=False,
            only=["dim_trips", "dim_routes"],
        )


def _write_fact(lake: Lake, days: Sequence[date]) -> None:
    complete_days = (
        set(days) & set(lake.exports().days()) & set(lake.trip_updates().days())
    )
    if incomplete_days := sorted(set(days) - complete_days):
        log.warning(
            "the fact stays as it is for %s: no timetable or no feed was loaded",
            ", ".join(map(str, incomplete_days)),
        )
    trips_by_day = lake.silver("trips").read(complete_days)
    lake.fact().load_days(
        build_delay_fact(lake.trip_updates().read(complete_days), trips_by_day),
        complete_days,
    )
    create_temp_views(lake, ["fact_train_trips"])


def prepare(
    lake: Lake, archives: DataFrame, blobs: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Load the archives and feeds, build the dimension and fact tables, and return the fact rows for `days`.

    Each day's updates are joined to that day's trips. Route test failures are recorded and logged but don't fail
    the job, since the fact table doesn't depend on the routes.
    """
    days = validate_days(days)
    run_in_parallel(
        lake.spark,
        lambda: load_timetable(lake, archives, days),
        lambda: load_feed(lake, blobs, days),
    )
    run_in_parallel(
        lake.spark,
        lambda: _write_dimensions(lake),
        lambda: _test_routes(lake, days),
        lambda: _write_fact(lake, days),
    )
    return lake.fact().read(days)


def timetable_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable for all days and report the row counts written."""
    archives = read_table(spark, data_dir, "timetable_archives")
    return load_timetable(
        Lake.temporary(spark),
        archives,
        collect_distinct_days(archives, since=FIRST_DAY),
    ).drop("path")


def gtfs_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable for all days and return the values stored in silver for undeclared columns."""
    archives = read_table(spark, data_dir, "timetable_archives")
    lake = Lake.temporary(spark)
    days = collect_distinct_days(archives)
    land_archives(lake, archives, days)
    silver.write_timetable(lake, days)
    return silver.read_extra_values(lake)


def gtfs_unknown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load members with no declared schema, such as shapes, as typed tables and return each stored value."""
    archives = read_table(spark, data_dir, "timetable_archives")
    lake = Lake.temporary(spark)
    load_other_tables(lake, archives, collect_distinct_days(archives))
    return silver.other_tables(lake).values()


def feed_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed for all days and return the silver trip updates."""
    blobs = read_table(spark, data_dir, "feed_blobs")
    return load_feed(
        Lake.temporary(spark), blobs, collect_distinct_days(blobs, since=FIRST_DAY)
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed for all days and return its nested entities, with unset fields as null."""
    blobs = read_table(spark, data_dir, "feed_blobs")
    return load_entities(Lake.temporary(spark), blobs, collect_distinct_days(blobs))


def data_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for all days and return the delay fact table."""
    archives, blobs = read_tables(spark, data_dir, "timetable_archives", "feed_blobs")
    return prepare(
        Lake.temporary(spark),
        archives,
        blobs,
        collect_distinct_days(archives, blobs, since=FIRST_DAY),
    )
