"""Backfill or reprocess a date range."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.aggregates import set_fingerprint
from railtempo.jobs.bronze import land_blobs, get_landed_days
from railtempo.jobs.days import (
    FIRST_DAY,
    validate_days,
    day_range,
    collect_distinct_days,
    filter_by_days,
)
from railtempo.jobs.silver import read_landed_updates
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.models import build_delay_fact
from railtempo.schemas import DATE, LONG, TEXT, struct
from railtempo.sources.loaded import days_with_timetable, read_daily_timetable
from railtempo.sources.tables import read_tables
from railtempo.storage.lake import Lake
from railtempo.storage.snapshots import SnapshotTable

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 92
_LEDGER_SCHEMA = struct(
    date=DATE,
    status=TEXT,
    update_rows=LONG,
    fact_rows=LONG,
    delay_sum=LONG,
    downloads=TEXT,
)


def backfill_ledger(lake: Lake) -> SnapshotTable:
    """Return the audit table of completed days, with each day's status and a digest of its source downloads."""
    return lake.snapshots("audit/backfill", _LEDGER_SCHEMA)


def _compute_download_digests(blobs: DataFrame, days: Sequence[date]) -> DataFrame:
    digest = F.to_json(set_fingerprint("blob_id")).alias("downloads")
    return (
        filter_by_days(blobs, days).groupBy(F.col("run_date").alias("date")).agg(digest)
    )


def _get_pending_days(
    ledger: SnapshotTable, blobs: DataFrame, days: Sequence[date]
) -> list[date]:
    """Return the days that were never completed or whose downloads have changed since completion."""
    stored_digests = dict(ledger.read().select("date", "downloads").collect())
    current_digests = (
        dict(_compute_download_digests(blobs, days).collect()) if stored_digests else {}
    )
    return [
        day
        for day in days
        if day not in stored_digests
        or current_digests.get(day, stored_digests[day]) != stored_digests[day]
    ]


def _build_ledger_rows(
    lake: Lake,
    blobs: DataFrame,
    days: Sequence[date],
    reloaded_days: Sequence[date],
    history_days: Sequence[date],
) -> DataFrame:
    """Build one ledger row per day, with metrics computed from the written tables."""
    updates = (
        lake.silver("trip_updates").read(days).groupBy(F.col("run_date").alias("date"))
    )
    fact = lake.fact().read(days).groupBy("date")
    day = F.col("date")
    status = (
        F.when(
            day.isin(reloaded_days),
            F.when(day.isin(history_days), "replaced").otherwise("added"),
        )
        .when(F.col("update_rows") > 0, "kept")
        .otherwise("missing")
    )
    return (
        lake.spark.range(1)
        .select(F.explode(F.lit(list(days))).alias("date"))
        .join(updates.agg(F.count("*").alias("update_rows")), "date", "left")
        .join(
            fact.agg(
                F.count("*").alias("fact_rows"), F.sum("trip_delay").alias("delay_sum")
            ),
            "date",
            "left",
        )
        .join(_compute_download_digests(blobs, days), "date", "left")
        .fillna(0, ["update_rows", "fact_rows", "delay_sum"])
        .withColumn("status", status)
    )


def _process_batch(
    lake: Lake,
    blobs: DataFrame,
    history: DataFrame | None,
    trips: DataFrame | None,
    days: Sequence[date],
) -> DataFrame:
    silver = lake.trip_updates()
    existing_updates = silver.read(days) if history is None else history
    _, history_days = run_in_parallel(
        lake.spark,
        lambda: land_blobs(lake, blobs, days),
        lambda: collect_distinct_days(filter_by_days(existing_updates, days)),
    )
    reloaded_days = get_landed_days(lake.blobs(), days)
    days_to_copy = set() if history is None else set(history_days) - set(reloaded_days)
    copied_updates = filter_by_days(existing_updates, days_to_copy).select(
        *silver.schema.names
    )
    silver.load_days(
        copied_updates.unionByName(read_landed_updates(lake, reloaded_days)),
        days_to_copy.union(reloaded_days),
    )
    fact_days = set(days).intersection(silver.days())
    if trips is None:
        fact_days.intersection_update(days_with_timetable(lake, "trips", days))
        trips = read_daily_timetable(lake, "trips", fact_days)
    lake.fact().load_days(build_delay_fact(silver.read(fact_days), trips), fact_days)
    return _build_ledger_rows(lake, blobs, days, reloaded_days, history_days)


def backfill(
    lake: Lake,
    blobs: DataFrame,
    history: DataFrame | None,
    trips: DataFrame | None,
    first: date,
    last: date,
    *,
    redo: bool = False,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Backfill the trip updates and fact table from `first` to `last` inclusive, and return a per-day report.

    A day with a readable feed is loaded from that feed and marked `replaced` if `history` (the previously collected
    trip updates) has rows for it, or `added` otherwise. Other days either retain their `history` rows (`kept`) or
    have no data and are left unchanged (`missing`). `history` defaults to the lake's trip updates. If `trips` is
    None, each day's updates are joined to the lake's timetable in effect on that day.

    The days in a batch are processed in the same Spark jobs and then recorded in the ledger, so an interrupted
    backfill reruns only incomplete batches. `redo` first deletes the date range from the ledger.
    """
    days = validate_days(day_range(first, last))
    ledger = backfill_ledger(lake)
    if redo:
        ledger.commit(ledger.read().filter(~F.col("date").between(first, last)))
    pending_days = _get_pending_days(ledger, blobs, days)
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        ledger_rows = _process_batch(lake, blobs, history, trips, batch_days)
        ledger.commit(
            ledger.read()
            .filter(~F.col("date").isin(batch_days))
            .unionByName(ledger_rows)
        )

    report = ledger.read().filter(F.col("date").between(first, last)).drop("downloads")
    if missing_days := collect_distinct_days(
        report.filter(F.col("status") == "missing"), column="date"
    ):
        log.warning("no input for %s", ", ".join(map(str, missing_days)))
    return report


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the collection start date through the latest day with input data."""
    blobs, history, trips = read_tables(
        spark, data_dir, "feed_blobs", "trip_updates", "trips"
    )
    last_day = max(
        collect_distinct_days(blobs, history), default=FIRST_DAY - timedelta(days=1)
    )
    return backfill(Lake.temporary(spark), blobs, history, trips, FIRST_DAY, last_day)
