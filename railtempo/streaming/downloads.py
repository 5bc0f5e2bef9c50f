"""Streaming ingestion of downloaded feeds and timetables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.operators.parallel import run_in_parallel
from railtempo.schemas import (
    DATE,
    INPUT_TABLES,
    INSTANT,
    INT,
    LONG,
    TEXT,
    TRIP_UPDATES,
    struct,
)
from railtempo.sources.archives import check_archives, has_table
from railtempo.sources.downloads import readable, with_content
from railtempo.sources.feed import check_blobs, read_stop_updates
from railtempo.sources.members import read_member
from railtempo.sources.tables import stream_table
from railtempo.storage.lake import Lake
from railtempo.storage.scratch import materialize
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable, PartitionedTable
from railtempo.streaming.batches import for_each_batch

_BATCH_PARTITION_COLUMNS = ("run_date", "batch_id")
_RECENCY_COLUMNS = ("run_date", "fetched_at", "archive_id")


def streamed_updates(lake: Lake) -> DailyTable:
    """Return the table of stop updates from all readable blobs. A replayed batch overwrites its own partitions."""
    return lake.daily(
        "silver/streamed_updates",
        struct(TRIP_UPDATES, blob_id=LONG, batch_id=LONG),
        _BATCH_PARTITION_COLUMNS,
    )


def quarantine_table(lake: Lake, source: str) -> DailyTable:
    """Return the table of unreadable `feed_blobs` or `timetable_archives` rows, with the error in `problem`."""
    schema = struct(INPUT_TABLES[source], problem=TEXT, batch_id=LONG)
    return lake.daily(f"bronze/unreadable/{source}", schema, _BATCH_PARTITION_COLUMNS)


def live_trips(lake: Lake) -> PartitionedTable:
    """Return the table of trips from each network's latest export, partitioned by network.

    An export with no trips writes one tombstone row with a null `run_date` to overwrite the previous export's partition.
    """
    schema = struct(
        network_id=LONG, run_date=DATE, trip_id=TEXT, route_id=TEXT, direction_id=INT
    )
    return PartitionedTable(
        lake.spark, f"{lake.root}/gold/live_trips", schema, ["network_id"]
    )


def _active_exports_table(lake: Lake) -> SnapshotTable:
    schema = struct(network_id=LONG, run_date=DATE, fetched_at=INSTANT, archive_id=LONG)
    return lake.snapshots("gold/live_exports", schema)


def _get_unreadable_rows(
    checked_df: DataFrame, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    unreadable_df = checked_df.filter(F.col("problem").isNotNull())
    return with_content(unreadable_df, batch_df, batch_df.columns[0]).withColumn(
        "batch_id", F.lit(batch_id)
    )


def append_feeds(lake: Lake, blobs: DataFrame) -> DataFrame:
    """Decode new blobs, append their stop updates exactly once, and return the full table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(check_blobs(batch_df).drop("content"))
        updates = read_stop_updates(
            with_content(readable(checked_df), batch_df, "blob_id"),
            "blob_id",
            "run_date",
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: streamed_updates(lake).replace_partitions(
                updates.withColumn("batch_id", F.lit(batch_id))
            ),
            lambda: quarantine_table(lake, "feed_blobs").replace_partitions(
                _get_unreadable_rows(checked_df, batch_df, batch_id)
            ),
        )

    for_each_batch(lake, "feeds", blobs, process_batch)
    return streamed_updates(lake).read().select("blob_id", *TRIP_UPDATES.names)


def _get_latest_per_network(exports: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("network_id").orderBy(
        *map(F.desc, _RECENCY_COLUMNS), "is_new"
    )
    return (
        exports.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def _upsert_network_exports(
    lake: Lake, checked_df: DataFrame, batch_df: DataFrame
) -> None:
    exports_table = _active_exports_table(lake)
    incoming_exports = (
        readable(checked_df)
        .filter(has_table("trips"))
        .select(*exports_table.schema.names, F.lit(True).alias("is_new"))
    )
    latest_exports = materialize(
        _get_latest_per_network(
            incoming_exports.union(
                exports_table.read().withColumn("is_new", F.lit(False))
            )
        )
    )
    new_exports = latest_exports.filter("is_new")
    trips = materialize(
        read_member(
            with_content(new_exports, batch_df, "archive_id"),
            "trips",
            "network_id",
            "run_date",
        )
    )
    networks_without_trips = new_exports.select("network_id").subtract(
        trips.select("network_id").distinct()
    )
    live_trips(lake).replace_partitions(
        trips.unionByName(networks_without_trips, allowMissingColumns=True)
    )
    exports_table.commit(latest_exports)


def refresh_trips(lake: Lake, archives: DataFrame) -> DataFrame:
    """Overwrite a network's trips when a more recent export arrives, and return the trip dimension."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(check_archives(batch_df).drop("content"))
        run_in_parallel(
            batch_df.sparkSession,
            lambda: _upsert_network_exports(lake, checked_df, batch_df),
            lambda: quarantine_table(lake, "timetable_archives").replace_partitions(
                _get_unreadable_rows(checked_df, batch_df, batch_id)
            ),
        )

    for_each_batch(lake, "timetables", archives, process_batch)
    return live_trips(lake).read().dropna(subset="run_date")


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched feeds into a silver table."""
    return append_feeds(
        Lake.temporary(spark), stream_table(spark, data_dir, "feed_blobs")
    )


def stream_timetable_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetched timetables into a trip dimension."""
    return refresh_trips(
        Lake.temporary(spark), stream_table(spark, data_dir, "timetable_archives")
    )
