"""Downloads: one row per fetch of a network's archive or feed, with the bytes in `content`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.clock import from_epoch
from railtempo.operators.joins import lookup_join

# Maps each download table to its id column and file glob pattern.
DOWNLOAD_FILES = {
    "timetable_archives": ("archive_id", "*.zip"),
    "feed_blobs": ("blob_id", "*.pb"),
}


class LayoutError(ValueError):
    """Raised when no date partition can be discovered in a download folder."""


def _check_folder_layout(spark: SparkSession, folder: str, table: str) -> DataFrame:
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=DOWNLOAD_FILES[table][1]
    )
    if not {"run_date", "date"} & set(files.columns) and files.inputFiles():
        raise LayoutError(
            f"the files in {folder} must lie in folders named run_date=<day> or date=<day>"
        )
    return files


def _as_downloads(files: DataFrame, table: str) -> DataFrame:
    def get_partition_column(*names: str, default: object) -> Column:
        return next(
            (F.col(name) for name in names if name in files.columns), F.lit(default)
        )

    return files.select(
        F.xxhash64("path", "modificationTime").alias(DOWNLOAD_FILES[table][0]),
        get_partition_column("network_id", default=0)
        .cast("bigint")
        .alias("network_id"),
        get_partition_column("run_date", "date", default=None)
        .cast("date")
        .alias("run_date"),
        from_epoch(F.unix_seconds("modificationTime")).alias("fetched_at"),
        "content",
    )


def downloads_from_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the files under `<folder>/run_date=<day>/network_id=<n>/` as `timetable_archives` or `feed_blobs`.

    The date partition may also be named `date=<day>`. Without a network partition, `network_id` defaults to 0.
    A file's modification time is used as its fetch time, so an overwritten file counts as a new download.
    """
    return _as_downloads(_check_folder_layout(spark, folder, table), table)


def stream_downloads(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int
) -> DataFrame:
    """Stream files like `downloads_from_files`, detecting only new paths. At least one file must already exist."""
    files = _check_folder_layout(spark, folder, table)
    if files.select("path").isEmpty():
        raise LayoutError(
            f"{folder} holds no file yet that shows how its folders are named"
        )
    options = {
        "pathGlobFilter": DOWNLOAD_FILES[table][1],
        "maxBytesPerTrigger": max_batch_bytes,
    }
    return _as_downloads(
        spark.readStream.load(folder, "binaryFile", files.schema, **options), table
    )


def deduplicate_downloads(
    checked_downloads: DataFrame, id_column: str, *tiebreakers: str
) -> DataFrame:
    """Keep the latest readable download per network and day, and drop the `content` column.

    Each unreadable download (non-null `problem`) is also kept once. Among rows with the same id, the first in
    `tiebreakers` order is kept. Spark also applies the window group limit before the shuffle, so a frequently
    fetched network does not cause skew.
    """
    dedup_window = Window.partitionBy("network_id", "run_date", "_alone").orderBy(
        F.desc("fetched_at"), F.desc(id_column), *tiebreakers
    )
    return (
        checked_downloads.drop("content")
        .withColumn("_alone", F.when(F.col("problem").isNotNull(), F.col(id_column)))
        .withColumn("_place", F.row_number().over(dedup_window))
        .filter(F.col("_place") == 1)
        .drop("_alone", "_place")
    )


def with_content(
    selected: DataFrame, downloads: DataFrame, id_column: str
) -> DataFrame:
    """Join `content` onto `selected`. If `selected` is materialized, Spark can broadcast it and avoid a shuffle."""
    join_keys = [id_column, "network_id", "run_date"]
    return lookup_join(downloads.select(*join_keys, "content"), selected, join_keys)


def readable(checked_downloads: DataFrame) -> DataFrame:
    """Return the downloads whose `problem` is null."""
    return checked_downloads.filter(F.col("problem").isNull()).drop("problem")
