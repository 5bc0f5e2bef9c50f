"""Data quality checks within and across the timetable tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import timetable_seconds
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_max,
)
from railtempo.schemas import GTFS_TABLES
from railtempo.sources.tables import read_table
from railtempo.storage.scratch import materialize

PRIMARY_KEYS = ("trips.trip_id", "routes.route_id", "stops.stop_id", "agency.agency_id")
FOREIGN_KEYS = {
    "trips.route_id": "routes.route_id",
    "trips.service_id": "calendar_dates.service_id",
    "routes.agency_id": "agency.agency_id",
    "stop_times.trip_id": "trips.trip_id",
    "stop_times.stop_id": "stops.stop_id",
    "stops.parent_station": "stops.stop_id",
    "transfers.from_stop_id": "stops.stop_id",
    "transfers.to_stop_id": "stops.stop_id",
}
ORDER_VIOLATION_COLUMNS = (
    "malformed_rows",
    "unordered_rows",
    "negative_dwells",
    "backward_rows",
)


def _value_counts(tables: Mapping[str, DataFrame], fields: Iterable[str]) -> DataFrame:
    def select_values(field: str) -> DataFrame:
        table, column = field.split(".")
        return tables[table].select(
            F.lit(field).alias("field"), F.col(column).alias("value")
        )

    all_values = reduce(DataFrame.unionByName, map(select_values, fields)).filter(
        F.col("value").isNotNull()
    )
    return all_values.groupBy("field", "value").agg(F.count("*").alias("row_count"))


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate primary keys (`repeated`) and orphaned foreign keys (`dangling`).

    Rows are aggregated by value before the join, so a busy stop or a long trip cannot skew it.
    """
    key_counts = _value_counts(
        tables, dict.fromkeys([*PRIMARY_KEYS, *FOREIGN_KEYS.values()])
    )
    duplicate_keys = key_counts.filter(
        F.col("field").isin(*PRIMARY_KEYS) & (F.col("row_count") > 1)
    )
    referenced_fields = F.create_map(
        *(F.lit(field) for pair in FOREIGN_KEYS.items() for field in pair)
    )
    orphaned_keys = (
        _value_counts(tables, FOREIGN_KEYS)
        .withColumn("target", referenced_fields[F.col("field")])
        .join(
            key_counts.withColumnRenamed("field", "target"),
            ["target", "value"],
            "left_anti",
        )
    )
    columns = ["field", "value", "row_count"]
    return duplicate_keys.select(
        F.lit("repeated").alias("problem"), *columns
    ).unionByName(orphaned_keys.select(F.lit("dangling").alias("problem"), *columns))


def find_order_violations(stop_times: DataFrame) -> DataFrame:
    """Count malformed times, ambiguous stop sequences and decreasing times for each affected trip."""
    trip_key = ["trip_id"]
    step_key = ["trip_id", "stop_sequence"]
    arrival = F.col("arrival_s")
    departure = F.col("departure_s")
    sequence = F.col("stop_sequence")
    parsed_times = stop_times.filter(F.col("trip_id").isNotNull()).withColumns(
        {
            "arrival_s": timetable_seconds("arrival_time"),
            "departure_s": timetable_seconds("departure_time"),
        }
    )
    is_malformed = (F.col("arrival_time").isNotNull() & arrival.isNull()) | (
        F.col("departure_time").isNotNull() & departure.isNull()
    )
    steps = parsed_times.groupBy(*step_key).agg(
        F.count_if(is_malformed).alias("malformed_rows"),
        F.when(sequence.isNull() | (F.count("*") > 1), F.count("*"))
        .otherwise(0)
        .alias("unordered_rows"),
        F.count_if(departure < arrival).alias("negative_dwells"),
        F.min(arrival).alias("first_arrival"),
        F.max(departure).alias("last_departure"),
    )
    aggregates = {
        "left_by": running_max(F.when(sequence.isNotNull(), F.col("last_departure")))
    }
    steps = with_running_aggregates(
        steps,
        trip_key,
        ["stop_sequence"],
        aggregates,
        split=has_large_group(stop_times, trip_key),
    )

    # Violations are rare, so join back only the violating steps to count the rows with decreasing times.
    runs_backwards = F.col("first_arrival") < F.col("left_by")
    violations = materialize(
        steps.filter((F.greatest(*ORDER_VIOLATION_COLUMNS[:3]) > 0) | runs_backwards)
    )
    backward_rows = (
        lookup_join(
            parsed_times,
            violations.filter(runs_backwards).select(*step_key, "left_by"),
            step_key,
        )
        .filter(arrival < F.col("left_by"))
        .select(*trip_key, F.lit(1).alias("backward_rows"))
    )
    return (
        violations.unionByName(backward_rows, allowMissingColumns=True)
        .groupBy(*trip_key)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in ORDER_VIOLATION_COLUMNS
            )
        )
    )


def timetable_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys and orphaned foreign keys across the timetable tables."""
    return find_key_violations(
        {
            name: read_table(spark, data_dir, name)
            for name in GTFS_TABLES
            if name != "feed_info"
        }
    )


def stop_times_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planned trips with malformed or out-of-order stop times."""
    return find_order_violations(read_table(spark, data_dir, "stop_times"))
