"""Ingest raw downloads into the bronze layer, byte for byte."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.jobs.days import collect_distinct_days, filter_by_days
from railtempo.operators.parallel import run_in_parallel
from railtempo.schemas import GTFS_TABLES
from railtempo.sources.archives import check_archives, unpack
from railtempo.sources.downloads import deduplicate_downloads, with_content
from railtempo.sources.feed import check_blobs
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.lake import Lake, MissingInputError
from railtempo.storage.scratch import materialize_with_metric
from railtempo.storage.tables import DailyTable

log = logging.getLogger(__name__)

READABLE, UNREADABLE = "readable", "unreadable"
OTHER_MEMBERS_PARTITION = "other"
ARCHIVE_NAME = "gtfs.zip"
BLOB_NAME = "trip_update.pb"
# Number of consecutive network ids that share a partition per day. A load rewrites only the partitions it affects.
NETWORKS_PER_GROUP = 32

_MEMBER_KEYS = ["network_id", "run_date", "member"]


def _network_group() -> Column:
    return F.expr(f"network_id DIV {NETWORKS_PER_GROUP} AS network_group")


def _partition_path() -> Column:
    return F.expr(
        "concat('run_date=', string(run_date), '/network_group=', string(network_group))"
    )


def _land_downloads(
    table: DailyTable,
    downloads: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    days: Sequence[date],
) -> None:
    """Upsert the latest readable download per network and day, and quarantine unreadable downloads.

    Incoming downloads are deduplicated against the stored ones, so a batch may cover a single network and a
    late-arriving older download overwrites nothing. Deduplication runs on metadata only, and only partitions
    that gain a new download are rewritten.
    """
    downloads = filter_by_days(downloads, days)
    existing = table.read(days)
    metadata_cols = ["download_id", "network_id", "run_date", "fetched_at", "problem"]
    incoming = validate(downloads).select(
        *metadata_cols, _network_group(), F.lit(True).alias("is_new")
    )
    candidates = incoming.union(
        existing.select(*metadata_cols, "network_group", F.lit(False))
    )
    partition_window = Window.partitionBy("run_date", "network_group")
    deduped = deduplicate_downloads(candidates, "download_id", "is_new").withColumn(
        "changes", F.bool_or("is_new").over(partition_window)
    )
    deduped, (new_count, unreadable_count) = materialize_with_metric(
        deduped,
        F.struct(F.count_if("is_new"), F.count_if(F.col("problem").isNotNull())),
    )
    if new_count:
        objects = with_content(
            deduped.filter("is_new"), downloads, "download_id"
        ).union(
            with_content(
                deduped.filter("changes AND NOT is_new"), existing, "download_id"
            )
        )
        status = F.when(F.col("problem").isNull(), READABLE).otherwise(UNREADABLE)
        table.replace_partitions(objects.withColumn("status", status), clustered=True)
    if unreadable_count:
        log.warning(
            "%d unreadable downloads are set aside in %s", unreadable_count, table.path
        )


def read_landed(
    table: DailyTable, days: Sequence[date] | None, status: str = READABLE
) -> DataFrame:
    """Read a bronze table's downloads with the given status for `days`, or for all days if None."""
    return table.read(days).filter(F.col("status") == status)


def get_landed_days(table: DailyTable, days: Sequence[date]) -> list[date]:
    """Return the subset of `days` that have a readable download in a bronze table."""
    return sorted(set(days).intersection(table.days(below=f"*/status={READABLE}")))


def land_archives(lake: Lake, archives: DataFrame, days: Sequence[date]) -> None:
    """Write the given days' timetable archives and their extracted members to bronze."""
    archives = archives.withColumnRenamed("archive_id", "download_id")
    # Re-extract members even if their archive already landed, since a run may have failed between the two writes.
    incoming_partitions = (
        filter_by_days(archives, days)
        .select("run_date", _network_group())
        .select(_partition_path())
        .distinct()
    )
    _, partition_paths = run_in_parallel(
        lake.spark,
        lambda: _land_downloads(lake.archives(), archives, check_archives, days),
        lambda: [path for (path,) in incoming_partitions.collect()],
    )
    affected_archives = read_landed(lake.archives(), days).filter(
        _partition_path().isin(partition_paths)
    )
    chunks = unpack(affected_archives, "network_id", "run_date", "network_group")
    table_partition = F.when(
        F.col("table_name").isin(*GTFS_TABLES), F.col("table_name")
    ).otherwise(OTHER_MEMBERS_PARTITION)
    lake.members().replace_folders(
        chunks.withColumn("shelf", table_partition), partition_paths, clustered=True
    )


def land_blobs(lake: Lake, blobs: DataFrame, days: Sequence[date]) -> None:
    """Write the given days' real-time feeds to bronze."""
    _land_downloads(
        lake.blobs(),
        blobs.withColumnRenamed("blob_id", "download_id"),
        check_blobs,
        days,
    )


def reassemble_members(chunks: DataFrame) -> DataFrame:
    """Concatenate stored chunks into one byte-exact row per member. Like a download, a member must be under 2 GB."""
    content = F.coalesce(
        F.expr("listagg(content) WITHIN GROUP (ORDER BY part)"), F.lit(b"")
    )
    members = chunks.groupBy(*_MEMBER_KEYS).agg(content.alias("content"))
    return members.select(
        *_MEMBER_KEYS, F.length("content").cast("bigint").alias("size_bytes"), "content"
    )


def read_landed_member(
    lake: Lake, network_id: int, day: date, member: str
) -> DataFrame:
    """Read one reassembled member by its full name in the archive. Raises `MissingInputError` if it never landed."""
    if day not in lake.members().days():
        raise MissingInputError(f"no timetable has landed for {day}")
    chunks = (
        lake.members()
        .read([day])
        .filter((F.col("network_id") == network_id) & (F.col("member") == member))
    )
    if chunks.isEmpty():
        raise MissingInputError(
            f"no member {member!r} of network {network_id} has landed for {day}"
        )
    return reassemble_members(chunks)


def list_stored_objects(lake: Lake) -> DataFrame:
    """List every readable object in bronze, with its size and SHA-256 digest.

    A member's digest is computed during extraction, so its chunks don't need to be reassembled here. The digest
    is null if the stored chunks no longer match the checksum recorded with it.
    """
    size = F.length("content").cast("bigint")

    def select_metadata(objects: DataFrame, source: str, name: str) -> DataFrame:
        metadata = {
            "source": F.lit(source),
            "member": F.lit(name),
            "size_bytes": size,
            "sha256": F.sha2("content", 256),
        }
        return objects.select(
            "network_id",
            "run_date",
            *(value.alias(key) for key, value in metadata.items()),
        )

    checksum_matches = F.sum((F.col("part") + 1) * F.crc32("content")) == F.max(
        "checksum"
    )
    member_aggs = F.sum(size).alias("size_bytes"), F.when(
        checksum_matches, F.max("sha256")
    ).alias("sha256")
    return (
        select_metadata(read_landed(lake.archives(), None), "raw", ARCHIVE_NAME)
        .unionByName(
            lake.members()
            .read()
            .groupBy(*_MEMBER_KEYS)
            .agg(*member_aggs)
            .withColumn("source", F.lit("theory"))
        )
        .unionByName(
            select_metadata(read_landed(lake.blobs(), None), "continue", BLOB_NAME)
        )
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all downloads and list the stored objects."""
    archives, blobs = read_tables(spark, data_dir, "timetable_archives", "feed_blobs")
    lake = Lake.temporary(spark)
    run_in_parallel(
        spark,
        lambda: land_archives(lake, archives, collect_distinct_days(archives)),
        lambda: land_blobs(lake, blobs, collect_distinct_days(blobs)),
    )
    return list_stored_objects(lake)


def bronze_member_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all timetable archives and read every member back from bronze."""
    archives = read_table(spark, data_dir, "timetable_archives")
    lake = Lake.temporary(spark)
    land_archives(lake, archives, collect_distinct_days(archives))
    return reassemble_members(lake.members().read())
