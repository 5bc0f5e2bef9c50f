"""Load landed bronze files into typed silver tables."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.jobs.bronze import OTHER_MEMBERS_PARTITION, read_landed, get_landed_days
from railtempo.jobs.inferred_tables import InferredTables
from railtempo.operators.parallel import run_in_parallel
from railtempo.schemas import DATE, GTFS_KEYS, GTFS_TABLES, LONG, TEXT, struct
from railtempo.sources.feed import decode_entities, read_stop_updates
from railtempo.sources.members import parse_table
from railtempo.storage.lake import Lake
from railtempo.storage.tables import DailyTable

log = logging.getLogger(__name__)

_MAX_NAMES_IN_WARNING = 20
_RECORD_ID_COLUMNS = {
    table: key[0] if key else "feed_publisher_name" for table, key in GTFS_KEYS.items()
}


def timetable_audit(lake: Lake) -> DailyTable:
    """Return the load audit table: source network count, row count and output path per day and timetable table."""
    schema = struct(
        run_date=DATE, table_name=TEXT, networks=LONG, row_count=LONG, path=TEXT
    )
    return lake.daily("audit/timetable_load", schema)


def _select_partition(pieces: DataFrame, partition: str) -> DataFrame:
    return pieces.filter(F.col("shelf") == partition).drop("shelf", "network_group")


def _warn_skipped_members(pieces: DataFrame) -> None:
    member_names = (
        _select_partition(pieces, OTHER_MEMBERS_PARTITION)
        .select("member")
        .distinct()
        .orderBy("member")
    )
    if sample_names := [row.member for row in member_names.take(_MAX_NAMES_IN_WARNING)]:
        log.warning(
            "members that are no known table stay in bronze and are not loaded, such as %s",
            sample_names,
        )


def _count_rows(lake: Lake, exports: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build audit rows for the tables present in the archives. Counting Parquet rows doesn't scan any columns."""
    network_counts = exports.groupBy("run_date", "table_name").agg(
        F.count("*").alias("networks")
    )
    tables = {name: lake.silver(name) for name in GTFS_TABLES}
    table_dfs = [
        table.read(days).select("run_date", F.lit(name).alias("table_name"))
        for name, table in tables.items()
    ]
    row_counts = (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("run_date", "table_name")
        .count()
    )
    paths = F.create_map(
        *(F.lit(part) for name, table in tables.items() for part in (name, table.path))
    )
    return network_counts.join(
        row_counts, ["run_date", "table_name"], "left"
    ).withColumns(
        {
            "row_count": F.coalesce("count", F.lit(0)),
            "path": F.concat(
                paths[F.col("table_name")],
                F.lit("/run_date="),
                F.col("run_date").cast("string"),
            ),
        }
    )


def write_timetable(lake: Lake, days: Sequence[date]) -> None:
    """Overwrite the given days in the eight timetable tables from landed archive members, and audit the load."""
    pieces = lake.members().read(days)

    def write_table(table: str) -> None:
        lake.silver(table).replace_days(
            parse_table(_select_partition(pieces, table), table, extras=True),
            days,
            clustered=True,
        )

    run_in_parallel(
        lake.spark,
        partial(_warn_skipped_members, pieces),
        *(partial(write_table, table) for table in GTFS_TABLES),
    )
    exports = pieces.filter(
        (F.col("shelf") != OTHER_MEMBERS_PARTITION) & (F.col("part") == 0)
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.exports().replace_days(exports, days),
        lambda: timetable_audit(lake).replace_days(
            _count_rows(lake, exports, days), days
        ),
    )


def read_extra_values(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Return one row per value in a column outside the declared timetable schemas, with its record id."""

    def explode_extras(table: str) -> DataFrame:
        stop_sequence = (
            F.col("stop_sequence") if table == "stop_times" else F.lit(None).cast("int")
        )
        id_columns = F.lit(table).alias("table_name"), F.col(
            _RECORD_ID_COLUMNS[table]
        ).alias("record_id")
        value_columns = stop_sequence.alias("stop_sequence"), F.explode("extras").alias(
            "column_name", "value"
        )
        return (
            lake.silver(table)
            .read(days)
            .select("network_id", "run_date", *id_columns, *value_columns)
        )

    return reduce(DataFrame.union, map(explode_extras, GTFS_TABLES))


def other_tables(lake: Lake) -> InferredTables:
    """Return the inferred-schema tables for archive members outside the eight known tables, covering all days."""
    return InferredTables(lake, "silver/other")


def current_other_tables(lake: Lake) -> InferredTables:
    """Return the current (undated) tables for archive members outside the eight known tables."""
    return InferredTables(lake, "silver/current/other")


def write_other_tables(lake: Lake) -> None:
    """Rebuild the `other_tables` from all landed days, since a new day may widen the type of any column."""
    other_tables(lake).replace(
        _select_partition(lake.members().read(), OTHER_MEMBERS_PARTITION)
    )


def write_current_timetable(lake: Lake, day: date) -> None:
    """Overwrite the current (undated) tables, both known and inferred, from the day's landed archive members."""
    pieces = lake.members().read([day])

    def write_table(table: str) -> None:
        lake.current(table).replace(
            parse_table(_select_partition(pieces, table), table, extras=True)
        )

    write_others = partial(
        current_other_tables(lake).replace,
        _select_partition(pieces, OTHER_MEMBERS_PARTITION),
    )
    run_in_parallel(
        lake.spark,
        write_others,
        *(partial(write_table, table) for table in GTFS_TABLES),
    )


def read_current(lake: Lake, table: str) -> DataFrame:
    """Read a current (undated) table, known or inferred, by name. Raises an error if it was never written."""
    if table in GTFS_TABLES and lake.current(table).exists():
        return lake.current(table).read()
    return current_other_tables(lake).read(table)


def read_landed_updates(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Read the stop updates from the given days' landed feeds."""
    return read_stop_updates(read_landed(lake.blobs(), days), "run_date")


def write_trip_updates(lake: Lake, days: Sequence[date]) -> None:
    """Overwrite the given days' trip updates from their landed feeds. Days with no data are left unchanged."""
    lake.trip_updates().load_days(
        read_landed_updates(lake, days), get_landed_days(lake.blobs(), days)
    )


def write_feed_entities(lake: Lake, days: Sequence[date]) -> None:
    """Overwrite the given days' nested feed entities from their landed feeds. Days with no data are left unchanged."""
    entities = decode_entities(
        read_landed(lake.blobs(), days), "run_date", as_sent=True
    )
    lake.silver("feed_entities").load_days(
        entities, get_landed_days(lake.blobs(), days)
    )
