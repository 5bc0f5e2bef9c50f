"""Compact the small files that frequent polling creates in the trip update history."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.storage.lake import Lake


def compact_updates(lake: Lake, days: Iterable[date] | None = None) -> DataFrame:
    """Compact the trip updates for `days` (default: all) and return daily row and file counts read from storage."""
    table = lake.trip_updates()
    days = (
        table.days() if days is None else sorted(set(days).intersection(table.days()))
    )
    files_before = {day: len(table.file_sizes(day)) for day in days}
    table.compact(days)
    file_stats = lake.spark.createDataFrame(
        [
            (day, files_before[day], len(sizes), sum(sizes))
            for day, sizes in zip(days, map(table.file_sizes, days))
        ],
        "run_date date, files_before long, files_after long, bytes_after long",
    )
    row_stats = (
        table.read(days)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("recuperation_date").alias("snapshots"),
            F.count("arrival_time").alias("timed_rows"),
            F.sum("arrival_delay").alias("delay_sum"),
        )
    )
    return row_stats.join(file_stats, "run_date", "right").fillna(0)
