"""Helpers for working with processing days."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import LOCAL_ZONE

# The first day of data collection.
FIRST_DAY = date(2026, 8, 4)


def today() -> date:
    """Return the current processing day in the local time zone."""
    return datetime.now(ZoneInfo(LOCAL_ZONE)).date()


def day_range(start: date, end: date) -> list[date]:
    """Return the days from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def validate_days(days: Iterable[date]) -> list[date]:
    """Return the days sorted and deduplicated. Raises `ValueError` if any is before `FIRST_DAY`."""
    sorted_days = sorted(set(days))
    if sorted_days and sorted_days[0] < FIRST_DAY:
        raise ValueError(
            f"cannot process {sorted_days[0]}: the first day is {FIRST_DAY}"
        )
    return sorted_days


def collect_distinct_days(
    *tables: DataFrame, column: str = "run_date", since: date = date.min
) -> list[date]:
    """Return the sorted distinct days across the tables. At most one row per day is collected to the driver."""
    days = reduce(
        DataFrame.union, (table.select(column) for table in tables)
    ).distinct()
    return sorted(day for (day,) in days.collect() if day is not None and day >= since)


def filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the rows whose `run_date` is in `days`."""
    return df.filter(F.col("run_date").isin(list(days)))
