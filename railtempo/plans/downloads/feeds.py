"""Audits and reports on the contents of the real-time feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import from_epoch
from railtempo.operators.asof import asof_join
from railtempo.operators.joins import lookup_join
from railtempo.plans.observed import mean_from_totals
from railtempo.sources.exports import daily_exports
from railtempo.sources.feed import (
    check_blobs,
    latest_daily_blobs,
    flatten_entities,
    read_stop_updates,
)
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.scratch import materialize


def audit_blobs(blobs: DataFrame) -> DataFrame:
    """Return each blob's readability and record counts, and whether it duplicates an earlier blob of its network."""
    blob_stats = materialize(
        check_blobs(blobs)
        .withColumns(
            {
                "size_bytes": F.length("content").cast("bigint"),
                "digest": F.sha2("content", 256),
                "delivery": F.struct("fetched_at", "blob_id"),
            }
        )
        .drop("content")
    )
    first_fetches = blob_stats.groupBy("network_id", "digest").agg(
        F.min("delivery").alias("first_delivery")
    )
    return lookup_join(blob_stats, first_fetches, ["network_id", "digest"]).select(
        "blob_id",
        "size_bytes",
        F.col("problem").isNull().alias("readable"),
        F.when(F.col("feed_ts") != 0, from_epoch("feed_ts")).alias("feed_time"),
        "entities",
        "trip_entities",
        "stop_updates",
        (F.col("delivery") > F.col("first_delivery")).alias("repeated"),
    )


def match_effective_timetables(blobs: DataFrame, exports: DataFrame) -> DataFrame:
    """Map each network and day in `blobs` to `timetable_date`, its latest export on or before that day, or null."""
    day_number = F.unix_date("run_date").alias("day")
    # The join is on distinct days rather than updates, so each network has at most one row per calendar day.
    return asof_join(
        blobs.select("network_id", "run_date", day_number).distinct(),
        exports.select(
            "network_id", day_number, F.col("run_date").alias("timetable_date")
        ),
        ["network_id"],
        "day",
        split=False,
    ).select("network_id", "run_date", "match.timetable_date")


def route_delays_asof_timetable(blobs: DataFrame, archives: DataFrame) -> DataFrame:
    """Compute mean daily delay per route, joining each feed to its network's latest timetable as of the feed's day."""
    exports = daily_exports(archives, ["trips"])
    trip_totals = (
        read_stop_updates(latest_daily_blobs(blobs), "network_id", "run_date")
        .groupBy("network_id", "run_date", "trip_id")
        .agg(F.count("*").alias("updates"), F.sum("arrival_delay").alias("delay_sum"))
    )
    trip_routes = (
        exports.rows("trips")
        .groupBy(
            "network_id",
            F.col("run_date").alias("timetable_date"),
            "trip_id",
            "route_id",
        )
        .agg(F.count("*").alias("copies"))
    )
    return (
        lookup_join(
            trip_totals,
            match_effective_timetables(blobs, exports.listing),
            ["network_id", "run_date"],
        )
        .join(trip_routes, ["network_id", "timetable_date", "trip_id"])
        .withColumns(
            {name: F.col(name) * F.col("copies") for name in ("updates", "delay_sum")}
        )
        .groupBy("network_id", "run_date", "route_id", "timetable_date")
        .agg(
            F.sum("updates").alias("fact_rows"), mean_from_totals().alias("mean_delay")
        )
    )


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feed entities into typed stop updates."""
    return flatten_entities(read_table(spark, data_dir, "feed_entities"), "run_date")


def feed_blob_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit record per fetched feed."""
    return audit_blobs(read_table(spark, data_dir, "feed_blobs"))


def fact_asof_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily route delays, falling back to the previous timetable when a download was missed."""
    return route_delays_asof_timetable(
        *read_tables(spark, data_dir, "feed_blobs", "timetable_archives")
    )
