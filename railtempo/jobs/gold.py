"""Build and test the warehouse models."""

import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.jobs.days import filter_by_days
from railtempo.operators.data_tests import DataTest, summarize
from railtempo.operators.parallel import side_by_side, run_in_parallel
from railtempo.plans.models import (
    ROUTE_TESTS,
    build_delay_fact,
    final_delay_by_route,
    rank_route_names,
    build_route_dimension,
    build_trip_dimension,
)
from railtempo.sources.tables import read_table, read_tables
from railtempo.storage.catalog import create_temp_views
from railtempo.storage.lake import GOLD_MODELS, Lake, MissingInputError
from railtempo.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maps the name of a silver table (`trips`, `routes`, `trip_updates`) to its DataFrame.
SourceReader = Callable[[str], DataFrame]


def make_source_reader(spark: SparkSession, data_dir: str) -> SourceReader:
    """Return a function that reads silver tables by name from `data_dir`."""
    return lambda name: read_table(spark, data_dir, name)


@dataclass(frozen=True)
class Model:
    name: str
    select: Callable[[Lake, SourceReader, Sequence[date] | None], DataFrame]
    depends_on: tuple[str, ...] = ()
    tests: tuple[DataTest, ...] = ()


def _select_fact(
    lake: Lake, sources: SourceReader, days: Sequence[date] | None
) -> DataFrame:
    updates = sources("trip_updates")
    return build_delay_fact(
        updates if days is None else filter_by_days(updates, days),
        lake.gold("dim_trips").read(),
    )


# Listed in topological order: each model comes after its dependencies.
MODELS = (
    Model(
        "dim_trips", lambda lake, sources, days: build_trip_dimension(sources("trips"))
    ),
    Model(
        "dim_routes",
        lambda lake, sources, days: build_route_dimension(sources("routes")),
        tests=ROUTE_TESTS,
    ),
    Model("fact_train_trips", _select_fact, depends_on=("dim_trips",)),
    Model(
        "train_delay",
        lambda lake, sources, days: final_delay_by_route(lake.fact().read(days)),
        depends_on=("fact_train_trips",),
    ),
)


def _write(
    lake: Lake, model_name: str, df: DataFrame, days: Sequence[date] | None
) -> None:
    if model_name != "fact_train_trips":
        lake.gold(model_name).replace(df)
    elif days is None:
        lake.fact().replace_partitions(df)
    else:
        lake.fact().load_days(df, days)


def _count_failed_tests(lake: Lake, model: Model) -> int:
    if not model.tests:
        return 0
    failed_tests = (
        summarize(lake.gold(model.name).read(), model.tests)
        .filter(~F.col("passed"))
        .collect()
    )
    for test in failed_tests:
        log.warning(
            "%s fails %s with %d failures", model.name, test.test_name, test.failures
        )
    return len(failed_tests)


def run_models(
    lake: Lake,
    sources: SourceReader,
    days: Sequence[date] | None,
    *,
    build: bool = True,
    test: bool = True,
    only: Collection[str] = GOLD_MODELS,
    models: Sequence[Model] = MODELS,
) -> dict[str, int]:
    """Build and/or test the models, and return the number of failed tests per model.

    The fact table and the mean delays per route cover `days`, or all days if None. Other fact partitions are
    preserved. A model whose dependency failed a test is skipped and omitted from the result. The rest are
    registered as temp views. Independent models are built concurrently.
    """

    def run_model(model: Model, dependencies: list[Future]) -> int | None:
        if build:
            if not all(future.result() == 0 for future in dependencies):
                log.warning(
                    "%s is skipped because a model it depends on failed its tests",
                    model.name,
                )
                return None
            _write(lake, model.name, model.select(lake, sources, days), days)
        return _count_failed_tests(lake, model) if test else 0

    futures: dict[str, Future] = {}
    with side_by_side(lake.spark) as submit:
        for model in (model for model in models if model.name in only):
            futures[model.name] = submit(
                run_model,
                model,
                [futures[name] for name in model.depends_on if name in only],
            )
    failures = {
        name: future.result()
        for name, future in futures.items()
        if future.result() is not None
    }
    create_temp_views(lake, failures)
    return failures


def build_model_report(
    lake: Lake, day: date | None, failures: dict[str, int]
) -> DataFrame:
    """Report row and failed test counts for each model that ran. The fact table's row count covers only `day`."""

    def summarize_model(model_name: str) -> DataFrame:
        df = (
            lake.fact().read([day])
            if model_name == "fact_train_trips"
            else lake.gold(model_name).read()
        )
        return df.select(
            F.lit(model_name).alias("model"),
            F.lit(day).cast("date").alias("date"),
            F.count("*").alias("row_count"),
            F.lit(failures[model_name]).alias("failed_tests"),
        )

    return reduce(DataFrame.unionByName, map(summarize_model, failures))


def dashboard_ranking(spark: SparkSession) -> DataFrame:
    """Run the dashboard's ranking query on the gold tables registered in the session."""
    return rank_route_names(spark.table("fact_train_trips"), spark.table("dim_routes"))


def rewrite_fact_day(lake: Lake, day: date, keep_other_days: bool = True) -> None:
    """Deduplicate and overwrite one day of the fact table, optionally dropping all other days."""
    fact = lake.fact()
    if day not in fact.days():
        raise MissingInputError(f"the fact has no day {day}")
    deduped = fact.read([day]).distinct()
    if keep_other_days:
        fact.replace_days(deduped, [day])
    else:
        # Materialize first, because a full overwrite clears the table before the day's rows are read.
        fact.replace(materialize(deduped))


def _build_models(spark: SparkSession, data_dir: str, *models: str) -> None:
    run_models(
        Lake.temporary(spark),
        make_source_reader(spark, data_dir),
        None,
        test=False,
        only=models,
    )


def dim_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip dimension and return it."""
    _build_models(spark, data_dir, "dim_trips")
    return spark.table("dim_trips")


def dim_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route dimension and return it."""
    _build_models(spark, data_dir, "dim_routes")
    return spark.table("dim_routes")


def fact_train_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delay fact table for all days and return it."""
    _build_models(spark, data_dir, "dim_trips", "fact_train_trips")
    return spark.table("fact_train_trips")


def train_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean final delay per route, over all days, and return it."""
    updates, trips = read_tables(spark, data_dir, "trip_updates", "trips")
    table = Lake.temporary(spark).gold("train_delay")
    table.replace(
        final_delay_by_route(build_delay_fact(updates, build_trip_dimension(trips)))
    )
    return table.read()


def route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables for all days and run the dashboard's query on them."""
    _build_models(spark, data_dir, "dim_trips", "dim_routes", "fact_train_trips")
    return dashboard_ranking(spark)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models for the latest day of trip updates, and return a per-model report."""
    lake = Lake.temporary(spark)
    sources = make_source_reader(spark, data_dir)
    day = sources("trip_updates").agg(F.max("run_date")).first()[0]
    return build_model_report(
        lake, day, run_models(lake, sources, [day] if day else [])
    )


def fact_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the latest fact day by partition overwrite and by full overwrite, and count the rows left by each."""
    updates, trips = read_tables(spark, data_dir, "trip_updates", "trips")

    def rewrite_and_count(mode: str) -> DataFrame:
        lake = Lake.temporary(spark)
        fact = lake.fact()
        fact.replace(build_delay_fact(updates, build_trip_dimension(trips)))
        if days := fact.days():
            rewrite_fact_day(lake, days[-1], keep_other_days=mode == "day")
        return (
            fact.read()
            .groupBy(F.lit(mode).alias("write_mode"), "date")
            .agg(
                F.count("*").alias("row_count"), F.sum("trip_delay").alias("delay_sum")
            )
        )

    day_mode_counts, table_mode_counts = run_in_parallel(
        spark, lambda: rewrite_and_count("day"), lambda: rewrite_and_count("table")
    )
    return day_mode_counts.unionByName(table_mode_counts)
