"""Tables derived from the silver trip updates, maintained incrementally by day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.jobs.days import collect_distinct_days, filter_by_days
from railtempo.operators.joins import lookup_join
from railtempo.operators.tuning import small_splits
from railtempo.plans.observed import (
    CALL_KEY,
    filter_arrivals,
    has_feed_time,
    is_plausible,
    stored_final_calls,
)
from railtempo.schemas import (
    BYTES,
    DATE,
    INSTANT,
    LONG,
    STOP_UPDATE,
    TEXT,
    TRIP_UPDATES,
    struct,
)
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.lake import Lake, MissingInputError
from railtempo.storage.merged import MergeOnReadTable
from railtempo.storage.tables import DailyTable

CLEAN, QUARANTINED = "clean", "quarantined"
DAYS_PER_MERGE = 92

# A sketch counts exactly up to 2**13 trips, and beyond that with a standard error of about one percent.
SKETCH_SIZE_BITS = 13


def screened_updates(lake: Lake) -> DailyTable:
    """Return the validated updates table, with each day partitioned into clean rows and quarantined rows with a `reason`."""
    schema = struct(TRIP_UPDATES, reason=TEXT, verdict=TEXT)
    return lake.daily("silver/screened_updates", schema, ["run_date", "verdict"])


def screening_audit(lake: Lake) -> DailyTable:
    return lake.daily(
        "audit/screening", struct(run_date=DATE, clean_rows=LONG, quarantined_rows=LONG)
    )


def stop_state(lake: Lake) -> MergeOnReadTable:
    """Return the table of the latest report per trip and stop. Its `days` note holds a digest of each merged day."""
    schema = struct(STOP_UPDATE, first_run_date=DATE)
    return MergeOnReadTable(
        lake.spark, f"{lake.root}/gold/stop_state", schema, newest_reports
    )


def change_log(lake: Lake) -> DailyTable:
    schema = struct(
        run_date=DATE,
        trip_id=TEXT,
        stop_id=TEXT,
        recuperation_date=INSTANT,
        arrival_delay=LONG,
        previous_delay=LONG,
        valid_until=INSTANT,
    )
    return lake.daily("gold/prediction_changes", schema)


def trip_sketches(lake: Lake) -> DailyTable:
    """Return the table of update counts and theta sketches of trip ids, per day and stop."""
    return lake.daily(
        "gold/trip_sketches",
        struct(stop_id=TEXT, updates=LONG, trips=BYTES, run_date=DATE),
    )


def with_quarantine_reason(trip_updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first validation rule an update fails, or null if it passes them all."""
    known_stops = stops.select("stop_id", F.lit(True).alias("known_stop")).distinct()
    reason = (
        F.when(~has_feed_time(), "no_feed_time")
        .when(F.col("stop_id") == "", "no_stop")
        .when(F.col("known_stop").isNull(), "unknown_stop")
        .when(
            ~(is_plausible("arrival_delay") & is_plausible("departure_delay")),
            "wild_delay",
        )
        .when(F.col("departure_time") < F.col("arrival_time"), "departs_before_arrival")
    )
    return lookup_join(trip_updates, known_stops, "stop_id", "left").select(
        *trip_updates.columns, reason.alias("reason")
    )


def screen_updates(
    lake: Lake, trip_updates: DataFrame, stops: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Split the given days' updates into clean and quarantined rows in one pass, and return the quarantined rows."""
    days = list(days)
    table = screened_updates(lake)
    verdict = F.col("verdict")
    validated = with_quarantine_reason(filter_by_days(trip_updates, days), stops)
    table.replace_days(
        validated.withColumn(
            "verdict", F.when(F.isnull("reason"), CLEAN).otherwise(QUARANTINED)
        ),
        days,
    )
    written = table.read(days)
    counts = written.groupBy("run_date").agg(
        F.count_if(verdict == CLEAN).alias("clean_rows"),
        F.count_if(verdict == QUARANTINED).alias("quarantined_rows"),
    )
    screening_audit(lake).replace_days(counts, days)
    return written.filter(verdict == QUARANTINED).drop("verdict")


def newest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per trip and stop. Associative and idempotent, so it can be applied incrementally."""
    latest_report = F.max(
        F.struct(
            "recuperation_date",
            "arrival_time",
            "departure_time",
            "arrival_delay",
            "departure_delay",
        )
    )
    return (
        reports.groupBy("trip_id", "stop_id")
        .agg(
            latest_report.alias("newest"),
            F.min("first_run_date").alias("first_run_date"),
        )
        .select("trip_id", "stop_id", "newest.*", "first_run_date")
    )


def _compute_day_digests(trip_updates: DataFrame) -> dict[str, str]:
    row_hash = F.xxhash64(*STOP_UPDATE.names, F.isnull("arrival_time")).cast(
        "decimal(20)"
    )
    digest_expr = F.concat_ws(":", F.count("*"), F.sum(row_hash))
    return {
        str(day): digest
        for day, digest in trip_updates.groupBy("run_date").agg(digest_expr).collect()
    }


def merge_stop_state(
    lake: Lake,
    trip_updates: DataFrame,
    days: Iterable[date],
    days_per_merge: int = DAYS_PER_MERGE,
) -> DataFrame:
    """Merge any of the given days that are new or changed into the state table, and return it.

    The state and its list of days are committed atomically, so an interrupted run never leaves a day partly merged.
    """
    table = stop_state(lake)
    merged_digests, incoming_digests = table.notes().get(
        "days", {}
    ), _compute_day_digests(filter_by_days(trip_updates, days))
    pending_days = sorted(
        day
        for day, digest in incoming_digests.items()
        if merged_digests.get(day) != digest
    )
    for start in range(0, len(pending_days), days_per_merge):
        batch_days = pending_days[start : start + days_per_merge]
        merged_digests |= {day: incoming_digests[day] for day in batch_days}
        reports = filter_by_days(
            trip_updates, map(date.fromisoformat, batch_days)
        ).withColumnRenamed("run_date", "first_run_date")
        with small_splits(lake.spark):
            table.merge(reports, days=dict(sorted(merged_digests.items())))
    return table.read()


def write_final_calls(lake: Lake, days: Iterable[date]) -> DataFrame:
    """Write the last report of each call for the loaded days, as input to the punctuality reports."""
    days, table = list(days), stored_final_calls(lake)
    if set(days).isdisjoint(lake.trip_updates().days()):
        raise MissingInputError(
            f"trip_updates has not been loaded for {', '.join(map(str, days))}"
        )
    table.renew(days)
    return table.read(days)


def get_delay_changes(trip_updates: DataFrame) -> DataFrame:
    """Return each call's first predicted arrival delay and every change to it, with their validity intervals."""
    call_window = Window.partitionBy(*CALL_KEY).orderBy("recuperation_date")
    return (
        filter_arrivals(trip_updates)
        .groupBy(*CALL_KEY, "recuperation_date")
        .agg(F.max("arrival_delay").alias("arrival_delay"))
        .withColumn("previous_delay", F.lag("arrival_delay").over(call_window))
        .filter(~F.col("arrival_delay").eqNullSafe(F.col("previous_delay")))
        .withColumn("valid_until", F.lead("recuperation_date").over(call_window))
    )


def write_change_log(
    lake: Lake, trip_updates: DataFrame, days: Iterable[date]
) -> DataFrame:
    """Overwrite the given days in the change log, and return their rows."""
    days = list(days)
    change_log(lake).replace_days(
        get_delay_changes(filter_by_days(trip_updates, days)), days
    )
    return change_log(lake).read(days)


def write_trip_sketches(
    lake: Lake, trip_updates: DataFrame, days: Iterable[date]
) -> None:
    """Overwrite the given days' update counts and trip sketches for each stop."""
    days = list(days)
    # Hash the ids first, because theta sketches ignore empty strings.
    trip_sketch = F.theta_sketch_agg(F.xxhash64("trip_id"), SKETCH_SIZE_BITS).alias(
        "trips"
    )
    summaries = (
        filter_by_days(trip_updates, days)
        .groupBy("run_date", "stop_id")
        .agg(F.count("*").alias("updates"), trip_sketch)
    )
    trip_sketches(lake).replace_days(summaries, days)


def estimate_trips_per_stop(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into update and distinct trip counts per stop and week. A null week is the stop's total."""
    week_start = F.date_sub("run_date", F.weekday("run_date"))
    trip_count = F.theta_sketch_estimate(F.theta_union_agg("trips", SKETCH_SIZE_BITS))
    return (
        sketches.withColumn("week_start", week_start)
        .groupingSets([["stop_id", "week_start"], ["stop_id"]], "stop_id", "week_start")
        .agg(F.sum("updates").alias("updates"), trip_count.alias("trip_count"))
    )


def update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all trip updates and return the quarantined rows, each with its reason."""
    updates, stops = read_tables(spark, data_dir, "trip_updates", "stops")
    return screen_updates(
        Lake.temporary(spark), updates, stops, collect_distinct_days(updates)
    )


def stop_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all days into the state table, keyed by trip and stop, and return it."""
    updates = read_table(spark, data_dir, "trip_updates")
    return merge_stop_state(
        Lake.temporary(spark), updates, collect_distinct_days(updates)
    )


def prediction_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change log of predicted delays from all feed snapshots."""
    updates = read_table(spark, data_dir, "trip_updates")
    return write_change_log(
        Lake.temporary(spark), updates, collect_distinct_days(updates)
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches for every day, and use them to estimate the number of distinct trips per stop."""
    updates = read_table(spark, data_dir, "trip_updates")
    lake = Lake.temporary(spark)
    write_trip_sketches(lake, updates, collect_distinct_days(updates))
    return estimate_trips_per_stop(trip_sketches(lake).read())
