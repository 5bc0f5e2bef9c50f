"""Exports: the most recently fetched readable archive for each network and day."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.sources.archives import CHUNK_SCHEMA, unpack_readable
from railtempo.sources.members import parse_table, repartition_chunks
from railtempo.storage.scratch import materialize

EXPORT_KEY = ("network_id", "run_date")


@dataclass(frozen=True)
class Exports:
    """The network and day of every export (`listing`) and the chunks of the requested members (`pieces`)."""

    listing: DataFrame
    pieces: DataFrame

    def having(self, table: str) -> DataFrame:
        """Return the network and day of the exports that contain `table`."""
        return self.pieces.filter(
            (F.col("table_name") == table) & (F.col("part") == 0)
        ).select(*EXPORT_KEY)

    def rows(self, table: str) -> DataFrame:
        """Parse `table` into typed rows, with the export's network and day as the leading columns."""
        return parse_table(
            repartition_chunks(self.pieces.filter(F.col("table_name") == table)), table
        )


def daily_exports(archives: DataFrame, tables: Collection[str]) -> Exports:
    """Load the exports, unpacking each archive once in the task that reads it. Only `tables` are stored or shuffled."""
    unpacked = materialize(
        unpack_readable(
            archives, *EXPORT_KEY, "fetched_at", "archive_id", tables=tables
        )
    )
    latest_archive_id = F.max_by(
        "archive_id", F.struct("fetched_at", "archive_id")
    ).alias("archive_id")
    latest_archives = (
        unpacked.filter(F.col("member").isNull())
        .groupBy(*EXPORT_KEY)
        .agg(latest_archive_id)
    )
    chunks = lookup_join(
        unpacked.filter(F.col("member").isNotNull()),
        latest_archives,
        "archive_id",
        "left_semi",
    )
    return Exports(
        latest_archives.select(*EXPORT_KEY),
        chunks.select(*EXPORT_KEY, *CHUNK_SCHEMA.names),
    )
