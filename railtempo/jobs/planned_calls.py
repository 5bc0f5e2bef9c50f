"""Expand the timetable into dated stop events, so that the schedule can be compared with the real-time feed."""

from pyspark.sql import DataFrame, SparkSession

from railtempo.plans.timetable.service import dated_calls
from railtempo.schemas import DATE, INSTANT, INT, TEXT, struct
from railtempo.sources.tables import read_tables
from railtempo.storage.lake import Lake
from railtempo.storage.tables import DailyTable


def planned_calls(lake: Lake) -> DailyTable:
    schema = struct(
        service_date=DATE,
        trip_id=TEXT,
        stop_sequence=INT,
        stop_id=TEXT,
        arrival_utc=INSTANT,
        departure_utc=INSTANT,
    )
    return lake.daily("gold/planned_calls", schema, ["service_date"])


def write_planned_calls(
    lake: Lake, stop_times: DataFrame, trips: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Overwrite only the service date partitions that the timetable covers, and return the full table."""
    table = planned_calls(lake)
    table.replace_partitions(dated_calls(stop_times, trips, calendar_dates))
    return table.read()


def scheduled_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scheduled stop events for all service days and return them."""
    timetable = read_tables(spark, data_dir, "stop_times", "trips", "calendar_dates")
    return write_planned_calls(Lake.temporary(spark), *timetable)
