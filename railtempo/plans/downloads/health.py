"""Completeness and freshness monitoring for the daily downloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.clock import from_epoch, interval_to_seconds
from railtempo.sources.archives import check_archives
from railtempo.sources.feed import check_blobs
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize_with_metric

_DAY_KEY = ["network_id", "run_date"]
_COUNT_COLUMNS = [
    "archive_fetches",
    "readable_archives",
    "feed_fetches",
    "readable_feeds",
]


def _daily_download_stats(archives: DataFrame, blobs: DataFrame) -> DataFrame:
    is_readable = F.isnull("problem")
    feed_lag = interval_to_seconds(
        F.col("fetched_at") - F.when(F.col("feed_ts") != 0, from_epoch("feed_ts"))
    )
    feed_summary = F.struct(
        "fetched_at", "blob_id", "stop_updates", feed_lag.alias("feed_lag_s")
    )
    archive_stats = (
        check_archives(archives)
        .groupBy(*_DAY_KEY)
        .agg(
            F.count("*").alias("archive_fetches"),
            F.count_if(is_readable).alias("readable_archives"),
        )
    )
    feed_stats = (
        check_blobs(blobs)
        .groupBy(*_DAY_KEY)
        .agg(
            F.count("*").alias("feed_fetches"),
            F.count_if(is_readable).alias("readable_feeds"),
            F.max(F.when(is_readable, feed_summary)).alias("feed"),
        )
    )
    return archive_stats.join(feed_stats, _DAY_KEY, "full")


def daily_health(archives: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row per network and day, from its first download to the latest download date of any network.

    Each row has the total and readable fetch counts. `timetable_age_days` is the number of days since the network's
    last readable archive. `stop_updates` and `feed_lag_s` give the update count of the day's latest readable feed
    and its age when fetched.
    """
    daily_stats, max_date = materialize_with_metric(
        _daily_download_stats(archives, blobs), F.max("run_date")
    )
    date_range = F.sequence(F.min("run_date"), F.lit(max_date).cast("date")).alias(
        "days"
    )
    date_spine = (
        daily_stats.groupBy("network_id")
        .agg(date_range)
        .select("network_id", F.explode("days").alias("run_date"))
    )
    running_window = Window.partitionBy("network_id").orderBy("run_date")
    last_export_date = F.max(
        F.when(F.col("readable_archives") > 0, F.col("run_date"))
    ).over(running_window)
    timetable_age = F.datediff("run_date", last_export_date).alias("timetable_age_days")
    return (
        date_spine.join(daily_stats, _DAY_KEY, "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            *_DAY_KEY,
            *_COUNT_COLUMNS,
            timetable_age,
            "feed.stop_updates",
            "feed.feed_lag_s"
        )
    )


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per network and day, whether the timetable and feed were fetched, readable and fresh."""
    return daily_health(
        *read_tables(spark, data_dir, "timetable_archives", "feed_blobs")
    )
