"""Streaming deduplication, delay alerting and sessionization of trip updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR, MINUTE, slot
from railtempo.jobs.days import collect_distinct_days
from railtempo.operators.parallel import run_in_parallel
from railtempo.operators.sessions import with_session_start
from railtempo.operators.tasks import estimate_task_count
from railtempo.plans.observed import (
    RUN_KEY,
    filter_arrivals,
    has_feed_time,
    last_report,
)
from railtempo.schemas import DATE, INSTANT, LONG, STOP_UPDATE, TEXT, struct
from railtempo.sources.tables import stream_table
from railtempo.storage.lake import Lake
from railtempo.storage.scratch import materialize, materialize_with_metric
from railtempo.storage.tables import DailyTable
from railtempo.streaming.batches import for_each_batch, upsert_days

ALERT_FROM_SECONDS = 15 * MINUTE
ALERT_UNTIL_SECONDS = 5 * MINUTE
JOURNEY_GAP_SECONDS = 6 * HOUR


def distinct_updates(lake: Lake) -> DailyTable:
    """Return the table of deduplicated stop updates, partitioned by snapshot date, which duplicates always share."""
    schema = struct(STOP_UPDATE, snapshot_date=DATE, batch_id=LONG)
    return lake.daily("silver/distinct_updates", schema, ["snapshot_date", "batch_id"])


def delay_alerts(lake: Lake) -> DailyTable:
    schema = struct(
        run_date=DATE,
        trip_id=TEXT,
        opened_at=INSTANT,
        closed_at=INSTANT,
        peak_delay=LONG,
    )
    return lake.daily("serving/delay_alerts", schema)


def _delay_levels_table(lake: Lake) -> DailyTable:
    schema = struct(
        trip_id=TEXT,
        recuperation_date=INSTANT,
        level=LONG,
        run_date=DATE,
        batch_id=LONG,
    )
    return lake.daily("serving/delay_levels", schema, ["run_date", "batch_id"])


def journeys(lake: Lake) -> DailyTable:
    """Return the journeys table, partitioned by last-seen date. `final_report` is the source of the final delay."""
    schema = struct(
        trip_id=TEXT,
        first_seen=INSTANT,
        last_seen=INSTANT,
        updates=LONG,
        final_report=struct(
            recuperation_date=INSTANT, arrival_time=INSTANT, arrival_delay=LONG
        ),
        last_date=DATE,
    )
    return lake.daily("gold/journeys", schema, ["last_date"])


def append_unseen_updates(lake: Lake, trip_updates: DataFrame) -> DataFrame:
    """Deduplicate updates across all batches, with no time limit, append the new ones, and return the full table."""
    table = distinct_updates(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            table.read(collect_distinct_days(batch_df, column="snapshot_date"))
            if table.exists()
            else table.read()
        )
        # On replay, rows written by this batch's previous attempt must not be treated as already seen.
        previous_updates = existing_df.filter(F.col("batch_id") < batch_id).select(
            *batch_df.columns
        )
        combined_df = batch_df.withColumn("seen", F.lit(False)).union(
            previous_updates.withColumn("seen", F.lit(True))
        )
        # A single shuffle co-locates duplicates and limits each task to a few date partitions for the write.
        num_partitions = estimate_task_count(batch_df.sparkSession, combined_df.count())
        repartitioned_df = combined_df.repartitionByRange(
            num_partitions, "snapshot_date", "trip_id", "stop_id", "recuperation_date"
        )
        new_updates = (
            repartitioned_df.groupBy(*batch_df.columns)
            .agg(F.bool_or("seen").alias("seen"))
            .filter("NOT seen")
        )
        table.replace_partitions(
            new_updates.withColumn("batch_id", F.lit(batch_id)), clustered=True
        )

    updates_with_date = trip_updates.select(
        *STOP_UPDATE.names,
        F.col("recuperation_date").cast("date").alias("snapshot_date")
    )
    for_each_batch(lake, "distinct_updates", updates_with_date, process_batch)
    return table.read().select(*STOP_UPDATE.names)


def alerts_from_levels(levels: DataFrame) -> DataFrame:
    """Compute delay alerts for each run, using the maximum `level` in each snapshot as its delay."""
    is_high_delay = F.col("level") >= ALERT_FROM_SECONDS
    is_low_delay = F.col("level") <= ALERT_UNTIL_SECONDS
    run_window = Window.partitionBy(*RUN_KEY).orderBy("recuperation_date")
    # Levels between the two thresholds can be dropped: they cannot open or close an alert, or be its peak.
    return (
        levels.groupBy(*RUN_KEY, "recuperation_date")
        .agg(F.max("level").alias("level"))
        .filter(is_high_delay | is_low_delay)
        .withColumn(
            "opens", is_high_delay & F.lag(is_low_delay, default=True).over(run_window)
        )
        .withColumn(
            "opened_at",
            F.max(F.when(F.col("opens"), F.col("recuperation_date"))).over(run_window),
        )
        .filter(F.col("opened_at").isNotNull())
        .groupBy(*RUN_KEY, "opened_at")
        .agg(
            F.min(F.when(is_low_delay, F.col("recuperation_date"))).alias("closed_at"),
            F.max("level").alias("peak_delay"),
        )
    )


def update_alerts(lake: Lake, trip_updates: DataFrame) -> DataFrame:
    """Refresh the alerts table from new trip updates, and return it.

    A late-arriving snapshot can shift, split or merge alerts, so each batch appends its delay levels to a log
    and recomputes the alerts for the affected dates from that log.
    """
    levels_table = _delay_levels_table(lake)
    alerts_table = delay_alerts(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        levels = materialize(
            batch_df.groupBy(*RUN_KEY, "recuperation_date").agg(
                F.max("arrival_delay").alias("level")
            )
        )
        days = collect_distinct_days(levels)
        previous_levels = (
            levels_table.read(days)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: alerts_table.replace_days(
                alerts_from_levels(previous_levels.unionByName(levels)), days
            ),
            lambda: levels_table.replace_partitions(
                levels.withColumn("batch_id", F.lit(batch_id))
            ),
        )

    timestamped_arrivals = (
        filter_arrivals(trip_updates)
        .filter(has_feed_time())
        .select(*RUN_KEY, "recuperation_date", "arrival_delay")
    )
    for_each_batch(lake, "delay_alerts", timestamped_arrivals, process_batch)
    return alerts_table.read()


def _merge_journey_segments(segments: DataFrame) -> DataFrame:
    """Merge segments that overlap or fall within the session gap into journeys."""
    return (
        with_session_start(
            segments, ["trip_id"], "first_seen", "last_seen", JOURNEY_GAP_SECONDS
        )
        .groupBy("trip_id", F.col("session_start").alias("first_seen"))
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("updates").alias("updates"),
            F.max("final_report").alias("final_report"),
        )
        .withColumn("last_date", F.col("last_seen").cast("date"))
    )


def _get_affected_days(existing_journeys: DataFrame, segments: DataFrame) -> list[date]:
    """Return the partition dates of existing journeys that may merge with a segment, plus the segments' end dates."""

    def explode_time_slots(df: DataFrame, margin: int) -> DataFrame:
        first_slot, last_slot = (
            slot(timestamp_col, JOURNEY_GAP_SECONDS)
            for timestamp_col in ("first_seen", "last_seen")
        )
        return df.withColumn(
            "slot", F.explode(F.sequence(first_slot - margin, last_slot + margin))
        )

    merge_candidates = explode_time_slots(existing_journeys, 0).join(
        explode_time_slots(segments, 1), ["trip_id", "slot"], "left_semi"
    )
    return collect_distinct_days(
        merge_candidates,
        segments.select(F.col("last_seen").cast("date").alias("last_date")),
        column="last_date",
    )


def update_journeys(lake: Lake, trip_updates: DataFrame) -> DataFrame:
    """Sessionize new updates into journeys, splitting on gaps of over six hours, and return all journeys."""
    table = journeys(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        segments = batch_df.groupBy(
            "trip_id", slot("recuperation_date", JOURNEY_GAP_SECONDS).alias("slot")
        ).agg(
            F.min("recuperation_date").alias("first_seen"),
            F.max("recuperation_date").alias("last_seen"),
            F.count("*").alias("updates"),
            last_report().alias("final_report"),
        )
        segments, min_date = materialize_with_metric(
            segments.drop("slot"), F.min(F.col("first_seen").cast("date"))
        )
        if min_date is None:
            return
        # Journeys last seen more than one session gap before the batch's earliest update cannot be affected.
        recent_journeys = table.read(
            day for day in table.days() if day >= min_date - timedelta(days=1)
        )
        days = _get_affected_days(recent_journeys, segments)
        upsert_days(
            table,
            batch_id,
            days,
            lambda existing_df: _merge_journey_segments(
                existing_df.drop("last_date").unionByName(segments)
            ),
        )

    timestamped_updates = trip_updates.filter(has_feed_time()).select(
        "trip_id", "recuperation_date", "arrival_time", "arrival_delay"
    )
    for_each_batch(lake, "journeys", timestamped_updates, process_batch)
    final_delay = F.col("final_report.arrival_delay").alias("final_delay")
    return table.read().select(
        "trip_id", "first_seen", "last_seen", "updates", final_delay
    )


def stream_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip updates into a deduplicated table."""
    return append_unseen_updates(
        Lake.temporary(spark), stream_table(spark, data_dir, "trip_updates")
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip updates and compute alerts that open at fifteen minutes of delay and close at five."""
    return update_alerts(
        Lake.temporary(spark), stream_table(spark, data_dir, "trip_updates")
    )


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip updates and sessionize them into journeys, each with its final delay."""
    return update_journeys(
        Lake.temporary(spark), stream_table(spark, data_dir, "trip_updates")
    )
