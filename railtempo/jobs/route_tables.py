"""Route tables maintained from the daily timetables: the validated dimension, the upserted table and the history."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.jobs.days import FIRST_DAY, collect_distinct_days, filter_by_days
from railtempo.operators.data_tests import find_failing_rows, summarize
from railtempo.operators.joins import lookup_join
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.downloads.changes import with_adjacent_export_dates
from railtempo.plans.models import ROUTE_TESTS, build_route_dimension
from railtempo.schemas import BOOLEAN, DATE, LONG, TEXT, struct
from railtempo.sources.exports import daily_exports
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.lake import GOLD_MODELS, Lake
from railtempo.storage.scratch import materialize, materialize_with_metric
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable

log = logging.getLogger(__name__)

# Tie-breakers for duplicate route ids: the row that sorts highest by these columns is kept.
_NAME_COLUMNS = ("route_long_name", "route_short_name")
_ROUTE_NAMES_SCHEMA = struct(route_id=TEXT, route_short_name=TEXT, route_long_name=TEXT)
_VALIDATION_SCHEMA = struct(
    run_date=DATE,
    route_rows=LONG,
    repeated_ids=LONG,
    null_ids=LONG,
    null_names=LONG,
    published=BOOLEAN,
)
_REPORTED_TESTS = {
    "repeated_ids": "unique_route_id",
    "null_ids": "not_null_route_id",
    "null_names": "not_null_terminal_station_1",
}


def served_routes(lake: Lake) -> SnapshotTable:
    """Return the table holding the latest route dimension that passed validation. Its `day` note is the run date."""
    return lake.snapshots("serving/dim_routes", GOLD_MODELS["dim_routes"])


def failed_routes(lake: Lake) -> DailyTable:
    """Return the audit table of failing rows that blocked a day's route dimension from being published."""
    return lake.daily(
        "audit/failed_routes",
        struct(GOLD_MODELS["dim_routes"], test_name=TEXT, run_date=DATE),
    )


def merged_routes(lake: Lake) -> SnapshotTable:
    """Return the table of all routes seen so far, with their latest names."""
    return lake.snapshots(
        "gold/merged_routes", struct(_ROUTE_NAMES_SCHEMA, last_seen=DATE)
    )


def route_versions(lake: Lake) -> SnapshotTable:
    """Return the SCD Type 2 table of route names. `valid_from` is inclusive and `valid_to` is exclusive."""
    schema = struct(
        network_id=LONG,
        route_id=TEXT,
        valid_from=DATE,
        valid_to=DATE,
        route_short_name=TEXT,
        route_long_name=TEXT,
    )
    return lake.snapshots("gold/route_history", schema)


def _validate_routes(exports: DataFrame, candidates: DataFrame) -> DataFrame:
    failures = (
        summarize(candidates, ROUTE_TESTS, by=["run_date"])
        .groupBy("run_date")
        .agg(
            F.bool_and("passed").alias("published"),
            *(
                F.max(F.when(F.col("test_name") == test, F.col("failures"))).alias(name)
                for name, test in _REPORTED_TESTS.items()
            ),
        )
    )
    row_counts = candidates.groupBy("run_date").agg(F.count("*").alias("route_rows"))
    days = exports.select("run_date").distinct()
    return (
        days.join(row_counts, "run_date", "left")
        .join(failures, "run_date", "left")
        .fillna(0)
        .fillna(True)
    )


def publish_tested_routes(
    lake: Lake, archives: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Stage and validate each day's route dimension, then publish the latest that passes (write-audit-publish).

    Returns the validation results for all days so far, each with the date being served as of that day. If a day
    passes and then fails after a refetch, it is no longer marked `published`, but its first version is still served.
    """
    days = list(days)
    exports = daily_exports(filter_by_days(archives, days), ["routes"])
    candidates = materialize(build_route_dimension(exports.rows("routes"), "run_date"))
    results, passed_days = materialize_with_metric(
        _validate_routes(exports.listing, candidates),
        F.collect_set(F.when(F.col("published"), F.col("run_date"))),
    )
    audit_table = lake.daily(
        "audit/route_verdicts", struct(_VALIDATION_SCHEMA, has_passed=BOOLEAN)
    )
    serving_table = served_routes(lake)
    serving_days = (
        [date.fromisoformat(serving_table.notes()["day"])]
        if serving_table.version()
        else []
    )
    all_passed_days = {
        *passed_days,
        *serving_days,
        *collect_distinct_days(audit_table.read().filter("published OR has_passed")),
    }

    def publish_latest() -> None:
        if passed_days and max(passed_days) == max([*passed_days, *serving_days]):
            serving_table.commit(
                filter_by_days(candidates, [max(passed_days)]), day=max(passed_days)
            )

    failing_rows = find_failing_rows(candidates, ROUTE_TESTS, by=["run_date"])
    run_in_parallel(
        lake.spark,
        publish_latest,
        lambda: failed_routes(lake).replace_days(failing_rows, days),
    )
    audit_table.replace_days(
        results.withColumn("has_passed", F.col("run_date").isin(all_passed_days)), days
    )

    passed_to_date = F.filter(
        F.lit(sorted(all_passed_days)).cast("array<date>"),
        lambda day: day <= F.col("run_date"),
    )
    return (
        audit_table.read()
        .drop("has_passed")
        .withColumn("serving_date", F.array_max(passed_to_date))
    )


def _deduplicate_routes(
    routes: DataFrame, keys: list[str], *order_by: str
) -> DataFrame:
    """Keep the row per key that sorts highest by `order_by`, then by route names. Rows with null ids are dropped."""
    top_row = F.max(F.struct(*order_by, *_NAME_COLUMNS)).alias("best")
    return (
        routes.filter(F.col("route_id").isNotNull())
        .groupBy(*keys)
        .agg(top_row)
        .select(*keys, "best.*")
    )


def upsert_routes(
    lake: Lake, initial: DataFrame, archives: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Upsert the given days' routes into the stored table, seeded from `initial`, and return it.

    The latest day's names take precedence regardless of merge order. Routes are never deleted.
    """
    table = merged_routes(lake)
    existing = (
        table.read()
        if table.version()
        else initial.withColumn("last_seen", F.lit(None).cast("date"))
    )
    incoming = daily_exports(filter_by_days(archives, days), ["routes"]).rows("routes")
    # Reprocessing a day overwrites the names it wrote earlier, since its archive may have been refetched.
    combined = existing.select(
        *_ROUTE_NAMES_SCHEMA.names, "last_seen", F.lit(False).alias("is_new")
    ).union(incoming.select(*_ROUTE_NAMES_SCHEMA.names, "run_date", F.lit(True)))
    table.commit(_deduplicate_routes(combined, ["route_id"], "last_seen", "is_new"))
    return table.read()


def with_upsert_action(merged: DataFrame, initial: DataFrame) -> DataFrame:
    """Add an `action` column marking each route as inserted, updated or unchanged relative to `initial`."""
    initial_names = _deduplicate_routes(initial, ["route_id"]).select(
        "route_id", F.struct(*_NAME_COLUMNS).alias("before")
    )
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*_NAME_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return merged.join(initial_names, "route_id", "left").select(
        *merged.columns, action.alias("action")
    )


def extend_route_history(lake: Lake, archives: DataFrame, since: date) -> DataFrame:
    """Apply the exports from `since` onward to the SCD Type 2 route history, and return it.

    Existing history for those days is rolled back first, so reruns are idempotent
    and a late-arriving day can be backfilled by passing it as `since`.
    """
    table = route_versions(lake)
    exports = daily_exports(archives.filter(F.col("run_date") >= since), ["routes"])
    export_dates = with_adjacent_export_dates(exports.having("routes"))
    daily_routes = _deduplicate_routes(
        exports.rows("routes"), ["network_id", "route_id", "run_date"]
    )

    existing = table.read().filter(F.col("valid_from") < since)
    was_closed = F.coalesce(F.col("valid_to") < since, F.lit(False))
    first_exports = export_dates.groupBy("network_id").agg(
        F.min("run_date").alias("valid_to")
    )
    # Open versions are valid until the network's first new export, and each exported row until the next export.
    intervals = lookup_join(
        existing.filter(~was_closed).drop("valid_to"),
        first_exports,
        "network_id",
        "left",
    ).unionByName(
        lookup_join(
            daily_routes, export_dates.drop("previous_date"), ["network_id", "run_date"]
        ).withColumnsRenamed({"run_date": "valid_from", "next_date": "valid_to"})
    )
    route_window = Window.partitionBy("network_id", "route_id").orderBy("valid_from")
    extends_previous = (
        F.lag(F.struct(F.col("valid_to").alias("valid_from"), *_NAME_COLUMNS))
        .over(route_window)
        .eqNullSafe(F.struct("valid_from", *_NAME_COLUMNS))
    )
    versions = (
        intervals.withColumn("starts", F.when(~extends_previous, F.col("valid_from")))
        .withColumn("starts", F.max("starts").over(route_window))
        .groupBy("network_id", "route_id", "starts", *_NAME_COLUMNS)
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .withColumnRenamed("starts", "valid_from")
    )
    table.commit(existing.filter(was_closed).unionByName(versions))
    return table.read()


def dq_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality tests on every day's route dimension, and report the date served as of each day."""
    archives = read_table(spark, data_dir, "timetable_archives")
    return publish_tested_routes(
        Lake.temporary(spark), archives, collect_distinct_days(archives)
    )


def routes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every day's routes into the loaded routes, and report the action taken for each."""
    routes, archives = read_tables(spark, data_dir, "routes", "timetable_archives")
    return with_upsert_action(
        upsert_routes(
            Lake.temporary(spark), routes, archives, collect_distinct_days(archives)
        ),
        routes,
    )


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of route names over all exports and return it."""
    archives = read_table(spark, data_dir, "timetable_archives")
    return extend_route_history(
        Lake.temporary(spark),
        archives,
        min(collect_distinct_days(archives), default=FIRST_DAY),
    )
