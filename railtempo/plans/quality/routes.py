"""Data tests for the route dimension, and matching of its terminal names to stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.text import normalize_name
from railtempo.operators.data_tests import find_failing_rows, summarize
from railtempo.operators.joins import lookup_join
from railtempo.plans.models import ROUTE_TESTS, build_route_dimension
from railtempo.plans.planned import STATION
from railtempo.sources.tables import read_table, read_tables


def match_terminals(routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Match terminals to stations by normalized name, returning the match count and smallest station ID for each."""
    terminals = (
        build_route_dimension(routes)
        .select(
            F.explode(F.array("terminal_station_1", "terminal_station_2")).alias(
                "terminal_name"
            )
        )
        .filter(F.col("terminal_name") != "")
        .distinct()
        .withColumn("folded", normalize_name("terminal_name"))
    )
    stations = (
        stops.filter(F.col("location_type") == STATION)
        .dropna(subset=["stop_id", "stop_name"])
        .groupBy(normalize_name("stop_name").alias("folded"))
        .agg(
            F.count_distinct("stop_id").alias("matches"),
            F.min("stop_id").alias("station_id"),
        )
    )
    # Check this after the join, so predicate pushdown can't cause the Python UDF to be evaluated twice.
    has_name = F.col("folded") != ""
    return lookup_join(terminals, stations, "folded", "left", null_safe=True).select(
        "terminal_name",
        F.coalesce(F.when(has_name, F.col("matches")), F.lit(0)).alias("matches"),
        F.when(has_name, F.col("station_id")).alias("station_id"),
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each route dimension test. `python -m railtempo test` exits with code 1 if any fails."""
    return summarize(
        build_route_dimension(read_table(spark, data_dir, "routes")), ROUTE_TESTS
    )


def dq_failing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the route dimension rows that fail a test, with one row per failed test."""
    failing_rows = find_failing_rows(
        build_route_dimension(read_table(spark, data_dir, "routes")), ROUTE_TESTS
    )
    return failing_rows.select(
        "test_name", "route_id", "route_short_name", "route_long_name"
    )


def terminal_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations that match the terminal names parsed from route names."""
    return match_terminals(*read_tables(spark, data_dir, "routes", "stops"))
