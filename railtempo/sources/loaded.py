"""Read previously loaded lake tables as input.

An export covers only upcoming days, and not every network delivers daily, so no single partition of the silver
timetable is a complete snapshot.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtempo.operators.joins import lookup_join
from railtempo.schemas import GTFS_KEYS, GTFS_TABLES, INPUT_TABLES
from railtempo.storage.lake import Lake, MissingInputError
from railtempo.storage.scratch import materialize_with_metric


def _read_exports(lake: Lake, table: str) -> DataFrame:
    return lake.exports().read().filter(F.col("table_name") == table)


def days_with_timetable(lake: Lake, table: str, days: Iterable[date]) -> list[date]:
    """Return the days on or after the table's first export from any network."""
    first_export_date = _read_exports(lake, table).agg(F.min("run_date")).first()[0]
    return [day for day in days if first_export_date and day >= first_export_date]


def read_daily_timetable(lake: Lake, table: str, days: Collection[date]) -> DataFrame:
    """Read each network's latest export of the table as of each day, with `run_date` set to that day."""
    next_export_date = F.lead("run_date").over(
        Window.partitionBy("network_id").orderBy("run_date")
    )
    effective_days = F.filter(
        F.lit(sorted(days)).cast("array<date>"),
        lambda day: (day >= F.col("run_date"))
        & F.coalesce(day < F.col("superseded"), F.lit(True)),
    )
    exports = _read_exports(lake, table).withColumn("superseded", next_export_date)
    exports, run_dates = materialize_with_metric(
        exports.select(
            "network_id", "run_date", F.explode(effective_days).alias("day")
        ),
        F.collect_set("run_date"),
    )
    df = lookup_join(
        lake.silver(table).read(run_dates or []), exports, ["network_id", "run_date"]
    )
    return df.drop("run_date").withColumnRenamed("day", "run_date")


def timetable_in_force(lake: Lake, table: str, day: date = date.max) -> DataFrame:
    """Read a timetable table as of `day`, defaulting to its latest state."""
    return read_daily_timetable(lake, table, [day]).select(*GTFS_TABLES[table].names)


def read_cumulative_timetable(
    lake: Lake, table: str, day: date = date.max
) -> DataFrame:
    """Read the latest version of every record (trip, stop, etc.) exported on or before `day`.

    The result is a single undated timetable that covers the trips from all of those days.
    """
    if not (
        days := [run_date for run_date in lake.exports().days() if run_date <= day]
    ):
        raise MissingInputError(
            "no timetable has been loaded" + ("" if day == date.max else f" by {day}")
        )
    # A trip's stop times are replaced as a unit.
    keys = ["network_id", *(["trip_id"] if table == "stop_times" else GTFS_KEYS[table])]
    df = lake.silver(table).read(days)
    latest = df.groupBy(*keys).agg(F.max("run_date").alias("run_date"))
    return lookup_join(df, latest, latest.columns, "left_semi", null_safe=True).select(
        *GTFS_TABLES[table].names
    )


def read_lake_table(
    lake: Lake, name: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read an input table from the lake for the given days (all by default).

    Raises `MissingInputError` if none of the requested data has been loaded.
    """
    if name in GTFS_TABLES:
        return read_cumulative_timetable(lake, name, max(days or [date.max]))
    download_tables = {"timetable_archives": lake.archives, "feed_blobs": lake.blobs}
    table = download_tables[name]() if name in download_tables else lake.silver(name)
    columns = INPUT_TABLES[name].names
    if not any(days is None or day in days for day in table.days()):
        raise MissingInputError(
            f"{name} has not been loaded"
            + (f" for {', '.join(map(str, days))}" if days else "")
        )
    return (
        table.read(days).withColumnRenamed("download_id", columns[0]).select(*columns)
    )
