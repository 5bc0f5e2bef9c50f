"""Build the warehouse incrementally from the lake's silver tables, skipping days with missing input."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.jobs.daily import load_feed, load_timetable
from railtempo.jobs.days import FIRST_DAY, day_range, collect_distinct_days
from railtempo.jobs.gold import MODELS, run_models
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.models import build_delay_fact, final_delay_by_route
from railtempo.sources.loaded import (
    days_with_timetable,
    read_daily_timetable,
    timetable_in_force,
)
from railtempo.sources.tables import read_tables
from railtempo.storage.lake import GOLD_MODELS, Lake

BUILT = "built"
NO_TIMETABLE = "no_timetable"
NO_FEED = "no_feed"


@dataclass(frozen=True)
class BuildResult:
    """The build status of each day, and the number of failed tests for each model that ran."""

    statuses: dict[date, str]
    failures: dict[str, int]

    def days(self, status: str) -> list[date]:
        return [
            day for day, day_status in self.statuses.items() if day_status == status
        ]

    def lacking(self) -> str:
        """Describe which sources are missing for which days, or return an empty string if none are."""
        missing = {"timetable": self.days(NO_TIMETABLE), "feed": self.days(NO_FEED)}
        formatted = {
            source: ", ".join(map(str, days))
            for source, days in missing.items()
            if days
        }
        return "; ".join(
            f"no {source} is loaded for {days}" for source, days in formatted.items()
        )


def build_days(
    lake: Lake,
    days: Sequence[date],
    *,
    test: bool = True,
    only: Collection[str] = GOLD_MODELS,
) -> BuildResult:
    """Build the models for days that have a feed (even an empty one) and a timetable in effect, and skip the rest.

    Each day's updates are joined to the trips in effect for each network on that day. The dimensions and
    `train_delay` reflect the latest day ever built, so a backfill doesn't roll them back.
    """
    timetable_days = set(days_with_timetable(lake, "trips", days))
    feed_days = set(lake.trip_updates().days())
    statuses = {
        day: (
            NO_TIMETABLE
            if day not in timetable_days
            else BUILT if day in feed_days else NO_FEED
        )
        for day in days
    }
    if not (complete_days := sorted(timetable_days & feed_days)):
        return BuildResult(statuses, {})
    latest_day = max([*complete_days, *lake.fact().days()])
    updates = lake.trip_updates().read(complete_days)
    select_overrides = {
        "fact_train_trips": lambda *_: build_delay_fact(
            updates, read_daily_timetable(lake, "trips", complete_days)
        ),
        "train_delay": lambda *_: final_delay_by_route(
            lake.fact().read([max(lake.fact().days(), default=latest_day)])
        ),
    }
    models = [
        replace(model, select=select_overrides.get(model.name, model.select))
        for model in MODELS
    ]
    sources = partial(timetable_in_force, lake, day=latest_day)
    return BuildResult(
        statuses,
        run_models(lake, sources, complete_days, test=test, only=only, models=models),
    )


def build_day_report(lake: Lake, result: BuildResult) -> DataFrame:
    """Report each day's status and fact row count, plus the latest built day as of that day and its served routes."""
    days = sorted(result.statuses)
    built_days = (day if result.statuses[day] == BUILT else None for day in days)
    calendar = lake.spark.createDataFrame(
        list(
            zip(
                days,
                map(result.statuses.get, days),
                accumulate(built_days, lambda last_built, day: day or last_built),
            )
        ),
        "date date, status string, serving_date date",
    )
    route_aggs = F.count("*").alias("rows"), F.bool_or(
        F.isnotnull("arrival_time")
    ).alias("timed")
    route_stats = lake.fact().read(days).groupBy("date", "route_id").agg(*route_aggs)
    daily_totals = route_stats.groupBy("date").agg(
        F.sum("rows").alias("fact_rows"), F.count_if("timed").alias("routes")
    )
    return (
        calendar.join(daily_totals.select("date", "fact_rows"), "date", "left")
        .join(
            daily_totals.select("date", "routes").toDF("serving_date", "served_routes"),
            "serving_date",
            "left",
        )
        .fillna(0)
        .select("date", "status", "fact_rows", "serving_date", "served_routes")
    )


def input_gated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads, try to build the warehouse for every day since `FIRST_DAY`, and return a per-day report."""
    archives, blobs = read_tables(spark, data_dir, "timetable_archives", "feed_blobs")
    lake = Lake.temporary(spark)
    download_days = collect_distinct_days(archives, blobs, since=FIRST_DAY)
    run_in_parallel(
        spark,
        lambda: load_timetable(lake, archives, download_days),
        lambda: load_feed(lake, blobs, download_days),
    )
    days = day_range(
        FIRST_DAY, max(download_days, default=FIRST_DAY - timedelta(days=1))
    )
    return build_day_report(lake, build_days(lake, days, test=False))
