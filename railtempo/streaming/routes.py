"""Streaming delay metrics per route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR, from_epoch, slot
from railtempo.jobs.days import collect_distinct_days
from railtempo.operators.joins import lookup_join
from railtempo.plans.observed import (
    filter_arrivals,
    fact_totals,
    has_feed_time,
    is_late,
    mean_from_totals,
)
from railtempo.plans.planned import with_route
from railtempo.schemas import DATE, DOUBLE, INSTANT, LONG, TEXT, struct
from railtempo.sources.feed import flatten_entities
from railtempo.sources.tables import read_table, read_tables, stream_table
from railtempo.storage.lake import Lake
from railtempo.storage.scratch import materialize
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable
from railtempo.streaming.batches import for_each_batch, upsert_days

PERIOD_HOURS = 3


def route_name_means(lake: Lake) -> SnapshotTable:
    """Return the dashboard table of mean delay per route name, with running totals for incremental updates."""
    schema = struct(
        route_long_name=TEXT, updates=LONG, mean_trip_delay=DOUBLE, delay_sum=LONG
    )
    return lake.snapshots("serving/route_name_means", schema)


def route_periods(lake: Lake) -> DailyTable:
    """Return the table of delay metrics per route and sliding window, partitioned by window start date."""
    schema = struct(
        period_start=INSTANT,
        route_id=TEXT,
        updates=LONG,
        late_updates=LONG,
        mean_delay=DOUBLE,
        max_delay=LONG,
        delay_sum=LONG,
        period_date=DATE,
    )
    return lake.daily("serving/route_periods", schema, ["period_date"])


def update_route_means(
    lake: Lake, entities: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Incrementally update the mean delay per route name from new feed entities, and return the result."""
    serving_table = route_name_means(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if serving_table.notes().get("batch_id") == batch_id:
            return
        batch_totals = lookup_join(fact_totals(batch_df, trips), routes, "route_id")
        existing_totals = serving_table.read().drop("mean_trip_delay")
        merged_totals = (
            existing_totals.unionByName(batch_totals.select(*existing_totals.columns))
            .groupBy("route_long_name")
            .agg(
                F.sum("updates").alias("updates"),
                F.sum("delay_sum").alias("delay_sum"),
                mean_from_totals().alias("mean_trip_delay"),
            )
        )
        serving_table.commit(merged_totals, batch_id=batch_id)

    updates = flatten_entities(entities).select(
        "trip_id", "arrival_time", "arrival_delay"
    )
    for_each_batch(lake, "route_means", updates, process_batch)
    return serving_table.read().drop("delay_sum")


def _aggregate_period_metrics(partial_aggregates: DataFrame, *keys: str) -> DataFrame:
    return partial_aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("updates", "late_updates", "delay_sum")),
        F.max("max_delay").alias("max_delay"),
        mean_from_totals().alias("mean_delay"),
    )


def _aggregate_batch_by_period(batch_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Pre-aggregate a batch by route and hour, then explode each hour into the sliding windows that contain it."""
    hourly_trip_metrics = batch_df.groupBy("trip_id", "hour").agg(
        F.count("*").alias("updates"),
        F.count_if(is_late()).alias("late_updates"),
        F.sum("arrival_delay").alias("delay_sum"),
        F.max("arrival_delay").alias("max_delay"),
    )
    window_start_hours = F.explode(
        F.sequence(F.col("hour") - (PERIOD_HOURS - 1), "hour")
    )
    return (
        _aggregate_period_metrics(
            with_route(hourly_trip_metrics, trips), "route_id", "hour"
        )
        .withColumn("hour", window_start_hours)
        .withColumn("period_start", from_epoch(F.col("hour") * HOUR))
        .withColumn("period_date", F.col("period_start").cast("date"))
        .drop("hour")
    )


def update_route_periods(
    lake: Lake, trip_updates: DataFrame, trips: DataFrame
) -> DataFrame:
    """Merge new updates into three-hour windows with a one-hour slide, and return all windows."""
    table = route_periods(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = materialize(_aggregate_batch_by_period(batch_df, trips))

        def merge(existing_metrics: DataFrame) -> DataFrame:
            return _aggregate_period_metrics(
                existing_metrics.unionByName(batch_metrics),
                "period_date",
                "period_start",
                "route_id",
            )

        upsert_days(
            table,
            batch_id,
            collect_distinct_days(batch_metrics, column="period_date"),
            merge,
        )

    timestamped_arrivals = filter_arrivals(trip_updates).filter(has_feed_time())
    arrivals_with_hour = timestamped_arrivals.select(
        "trip_id", "arrival_delay", slot("recuperation_date", HOUR).alias("hour")
    )
    for_each_batch(lake, "route_periods", arrivals_with_hour, process_batch)
    return table.read().drop("delay_sum", "period_date")


def stream_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed entities and compute the mean delay per route name."""
    entities = stream_table(spark, data_dir, "feed_entities")
    return update_route_means(
        Lake.temporary(spark),
        entities,
        *read_tables(spark, data_dir, "trips", "routes"),
    )


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trip updates and compute sliding-window delay metrics per route."""
    updates = stream_table(spark, data_dir, "trip_updates")
    return update_route_periods(
        Lake.temporary(spark), updates, read_table(spark, data_dir, "trips")
    )
