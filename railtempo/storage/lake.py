"""Data lake layout: the path and schema of each table under a storage root."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import MapType, StructType

from railtempo.schemas import (
    BYTES,
    DATE,
    DOUBLE,
    GTFS_TABLES,
    INPUT_TABLES,
    INSTANT,
    INT,
    LONG,
    TEXT,
    struct,
)
from railtempo.sources.archives import CHUNK_SCHEMA
from railtempo.storage.compaction import CompactableTable
from railtempo.storage.files import HadoopFileSystem
from railtempo.storage.scratch import new_scratch_path
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable, Table

DOWNLOAD_SCHEMA = struct(
    download_id=LONG,
    network_id=LONG,
    fetched_at=INSTANT,
    content=BYTES,
    problem=TEXT,
    run_date=DATE,
)
GOLD_MODELS = {
    "dim_trips": struct(trip_id=TEXT, route_id=TEXT, direction_id=INT),
    "dim_routes": struct(
        route_id=TEXT,
        route_short_name=TEXT,
        route_long_name=TEXT,
        terminal_station_1=TEXT,
        terminal_station_2=TEXT,
    ),
    "fact_train_trips": struct(
        trip_id=TEXT,
        route_id=TEXT,
        arrival_time=INSTANT,
        trip_delay=LONG,
        recuperation_date=INSTANT,
        date=DATE,
    ),
    "train_delay": struct(route_id=TEXT, mean_delay=DOUBLE),
}


class MissingInputError(LookupError):
    """Raised when input required by a job or report has not been loaded."""


def _timetable_schema(table: str) -> StructType:
    """Return a table's declared schema plus `network_id` and an `extras` map for undeclared source columns."""
    return struct(GTFS_TABLES[table], extras=MapType(TEXT, TEXT), network_id=LONG)


class Lake:
    """Provides access to the tables under a storage root, which can be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch directory, for running a job without keeping its output."""
        return cls(spark, new_scratch_path(spark))

    def exists(self) -> bool:
        """Return whether any data has been loaded."""
        return bool(
            HadoopFileSystem(self.spark, self.root).matching(
                self.root, "{bronze,silver}"
            )
        )

    def archives(self) -> DailyTable:
        """Return the table of daily archives per network, with invalid ones in a separate `status` partition."""
        return self._bronze("raw", DOWNLOAD_SCHEMA, "status")

    def blobs(self) -> DailyTable:
        """Return the table of daily feeds per network, with invalid ones in a separate `status` partition."""
        return self._bronze("continue", DOWNLOAD_SCHEMA, "status")

    def members(self) -> DailyTable:
        """Return the table of extracted chunks, with one `shelf` partition per known table and one for all others."""
        return self._bronze(
            "theory", struct(CHUNK_SCHEMA, network_id=LONG, run_date=DATE), "shelf"
        )

    def _bronze(
        self, source: str, schema: StructType, partition_col: str
    ) -> DailyTable:
        schema = struct(schema, network_group=LONG, **{partition_col: TEXT})
        return self.daily(
            f"bronze/{source}", schema, ["run_date", "network_group", partition_col]
        )

    def silver(self, table: str) -> DailyTable:
        """Return a date-partitioned silver table: `trip_updates`, `feed_entities` or a timetable table."""
        if table in GTFS_TABLES:
            return self.daily(
                f"silver/{table}", struct(_timetable_schema(table), run_date=DATE)
            )
        return (
            self.trip_updates()
            if table == "trip_updates"
            else self.daily(f"silver/{table}", INPUT_TABLES[table])
        )

    def trip_updates(self) -> CompactableTable:
        return CompactableTable(
            self.spark, f"{self.root}/silver/trip_updates", INPUT_TABLES["trip_updates"]
        )

    def exports(self) -> DailyTable:
        """Return the manifest of timetable tables delivered per network and day, including empty ones."""
        return self.daily(
            "silver/exports", struct(network_id=LONG, table_name=TEXT, run_date=DATE)
        )

    def current(self, table: str) -> Table:
        """Return the unpartitioned copy of a timetable table maintained by the one-shot refresh."""
        return Table(
            self.spark,
            f"{self.root}/silver/current/{table}.parquet",
            _timetable_schema(table),
        )

    def gold(self, model: str) -> Table:
        if model == "fact_train_trips":
            return self.fact()
        return Table(self.spark, f"{self.root}/gold/{model}", GOLD_MODELS[model])

    def fact(self) -> DailyTable:
        return self.daily(
            "gold/fact_train_trips", GOLD_MODELS["fact_train_trips"], ["date"]
        )

    def daily(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ("run_date",)
    ) -> DailyTable:
        return DailyTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def snapshots(self, name: str, schema: StructType) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema)

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
