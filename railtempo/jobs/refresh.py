"""Refresh the whole warehouse from a single day's downloads in one command."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtempo.jobs.bronze import land_archives, land_blobs
from railtempo.jobs.days import collect_distinct_days, filter_by_days
from railtempo.jobs.gold import run_models
from railtempo.jobs.silver import write_current_timetable, write_trip_updates
from railtempo.operators.parallel import run_in_parallel
from railtempo.sources.archives import readable_archives
from railtempo.sources.downloads import readable
from railtempo.sources.feed import check_blobs
from railtempo.sources.tables import read_tables
from railtempo.storage.catalog import register_external_tables
from railtempo.storage.lake import Lake


def find_latest_complete_day(archives: DataFrame, blobs: DataFrame) -> date | None:
    """Return the latest day with a readable archive and a readable feed, without parsing earlier days' downloads."""
    spark = archives.sparkSession
    archive_days, blob_days = run_in_parallel(
        spark,
        lambda: collect_distinct_days(archives),
        lambda: collect_distinct_days(blobs),
    )
    for day in sorted(set(archive_days) & set(blob_days), reverse=True):
        readable_downloads = readable_archives(
            filter_by_days(archives, [day])
        ), readable(check_blobs(filter_by_days(blobs, [day])))
        if not any(
            run_in_parallel(
                spark, *(downloads.isEmpty for downloads in readable_downloads)
            )
        ):
            return day
    return None


def refresh(
    lake: Lake, archives: DataFrame, blobs: DataFrame, database: str | None = None
) -> date | None:
    """Rebuild the current timetable and all four models from the latest complete day, and return that day.

    This job runs no data tests. Afterwards any session can read the models via `catalog.create_temp_views`, or from
    `database` in the cluster's catalog if one is given. If there is no complete day, this is a no-op.
    """
    day = find_latest_complete_day(archives, blobs)
    if day is None:
        return None

    def refresh_timetable() -> None:
        land_archives(lake, archives, [day])
        write_current_timetable(lake, day)

    def refresh_feed() -> None:
        land_blobs(lake, blobs, [day])
        write_trip_updates(lake, [day])

    def read_source(name: str) -> DataFrame:
        return (
            lake.silver(name).read([day])
            if name == "trip_updates"
            else lake.current(name).read()
        )

    run_in_parallel(lake.spark, refresh_timetable, refresh_feed)
    run_models(lake, read_source, [day], test=False)
    if database:
        register_external_tables(lake, database)
    return day


def one_shot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse and return the published mean final delay per route."""
    lake = Lake.temporary(spark)
    refresh(lake, *read_tables(spark, data_dir, "timetable_archives", "feed_blobs"))
    return lake.gold("train_delay").read()
