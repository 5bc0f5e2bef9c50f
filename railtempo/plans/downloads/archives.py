"""Profiling of timetable archives: their contents, inferred schemas and the values rejected on load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtempo.functions.csv_values import (
    INFERRED_TYPES,
    split_line,
    empty_to_null,
    infer_type_index,
    parse_value,
)
from railtempo.schemas import DATE, DOUBLE, GTFS_TABLES, INT, TEXT
from railtempo.sources.archives import readable_archives, unpack_readable
from railtempo.sources.exports import EXPORT_KEY, daily_exports
from railtempo.sources.members import (
    column_names,
    data_lines,
    read_member,
    repartition_chunks,
)
from railtempo.sources.tables import read_table
from railtempo.storage.scratch import materialize

INFERENCE_ROWS = 10_000

_TYPED_COLUMNS = {
    table: typed
    for table, schema in GTFS_TABLES.items()
    if (typed := [field for field in schema if field.dataType != TEXT])
}


def member_statuses(checked_archives: DataFrame, *keep_cols: str) -> DataFrame:
    """Classify each member of readable archives as `known` or `skipped`, and list absent GTFS tables as `missing`."""
    known_tables = F.lit(list(GTFS_TABLES))

    def build_entry(table: Column, member: Column, status: Column) -> Column:
        return F.struct(
            table.alias("table_name"), member.alias("member"), status.alias("status")
        )

    def member_entry(file: Column) -> Column:
        status = F.when(
            F.array_contains(known_tables, file["table_name"]), "known"
        ).otherwise("skipped")
        return build_entry(file["table_name"], file["member"], status)

    def missing_entry(table: Column) -> Column:
        return build_entry(table, F.lit(None).cast("string"), F.lit("missing"))

    missing_tables = F.array_except(known_tables, "members.table_name")
    return checked_archives.select(
        *keep_cols,
        F.inline(
            F.concat(
                F.transform("members", member_entry),
                F.transform(missing_tables, missing_entry),
            )
        ),
    )


def rejected_values(chunks: DataFrame, *keep_cols: str) -> DataFrame:
    """Count the `occurrences` of each non-empty value in a numeric or date column that fails to parse."""

    def describe_column(name: str, type_name: str) -> Column:
        index = (F.array_position("names", name) - 1).cast("int")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(type_name).alias("kind"),
            index.alias("place"),
        )

    column_specs = F.coalesce(
        *(
            F.when(
                F.col("table_name") == table,
                F.array(
                    *(
                        describe_column(field.name, field.dataType.simpleString())
                        for field in fields
                    )
                ),
            )
            for table, fields in _TYPED_COLUMNS.items()
        )
    )
    raw_value = F.col("raw_value")
    parsed_by_type = {
        dtype.simpleString(): parse_value(raw_value, dtype)
        for dtype in (INT, DOUBLE, DATE)
    }
    parse_failed = F.coalesce(
        *(
            F.when(F.col("kind") == type_name, value.isNull())
            for type_name, value in parsed_by_type.items()
        )
    )
    return (
        chunks.withColumn("names", column_names())
        .select(
            *keep_cols,
            "table_name",
            column_specs.alias("columns"),
            data_lines().alias("lines"),
        )
        .select(*keep_cols, "table_name", "columns", F.explode("lines").alias("line"))
        .withColumn("values", split_line(F.col("line")))
        .select(*keep_cols, "table_name", "values", F.inline("columns"))
        .withColumn("raw_value", empty_to_null(F.get("values", "place")))
        .filter(raw_value.isNotNull() & parse_failed)
        .groupBy(*keep_cols, "table_name", "column_name", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def infer_column_types(
    chunks: DataFrame, *keep_cols: str, sample_rows: int = INFERENCE_ROWS
) -> DataFrame:
    """Infer the type of each header column from the first `sample_rows` rows of its archive member.

    A member without a header yields one row with a null `position`.
    """
    is_header = F.col("part") == 0
    raw_value = empty_to_null(F.col("value"))
    remaining_rows = (sample_rows - F.col("rows_before")).cast("int")
    lines = F.when(is_header, F.array("header")).otherwise(
        F.slice(data_lines(), 1, remaining_rows)
    )
    type_names = F.lit([dtype.simpleString() for dtype in INFERRED_TYPES])
    return (
        repartition_chunks(chunks.filter(F.col("rows_before") < sample_rows))
        .select(*keep_cols, "table_name", "part", F.explode(lines).alias("line"))
        .select(
            *keep_cols,
            "table_name",
            "part",
            F.posexplode_outer(split_line(F.col("line"))).alias("place", "value"),
        )
        .withColumn("text", F.when(~is_header, raw_value))
        # Aggregate a column's values separately from its name so the large aggregation stays a hash aggregate.
        .groupBy(
            *keep_cols,
            "table_name",
            "place",
            F.when(is_header, F.col("value")).alias("name"),
        )
        .agg(F.max(infer_type_index(F.col("text"))).alias("width"))
        .groupBy(*keep_cols, "table_name", (F.col("place") + 1).alias("position"))
        .agg(F.max("name").alias("column_name"), F.max("width").alias("width"))
        .filter(F.col("column_name").isNotNull() | F.col("position").isNull())
        .withColumn(
            "inferred_type",
            F.coalesce(F.get(type_names, "width"), F.lit(TEXT.simpleString())),
        )
        .drop("width")
    )


def schema_drift(archives: DataFrame, sample_rows: int = INFERENCE_ROWS) -> DataFrame:
    """Compare the inferred column types of each daily archive with those of the network's previous export."""
    chunks = daily_exports(archives, GTFS_TABLES).pieces
    column_types = materialize(
        infer_column_types(chunks, *EXPORT_KEY, sample_rows=sample_rows)
    )
    member_key = ["network_id", "table_name", "run_date"]
    window = Window.partitionBy("network_id", "table_name").orderBy("run_date")
    next_dates = (
        column_types.select(*member_key)
        .distinct()
        .withColumn("next_date", F.lead("run_date").over(window))
    )
    previous_types = (
        column_types.groupBy(*member_key, "column_name")
        .agg(F.min_by("inferred_type", "position").alias("previous_type"))
        .join(next_dates, member_key)
        .select(
            "network_id",
            "table_name",
            F.col("next_date").alias("run_date"),
            "column_name",
            "previous_type",
        )
    )
    return (
        column_types.filter(F.col("position").isNotNull())
        .join(previous_types, [*member_key, "column_name"], "left")
        .select(
            "network_id",
            "run_date",
            "table_name",
            "position",
            "column_name",
            "inferred_type",
            "previous_type",
        )
    )


def gtfs_member_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known, skipped and missing tables of every readable archive."""
    return member_statuses(
        readable_archives(read_table(spark, data_dir, "timetable_archives")),
        "archive_id",
    )


def gtfs_stop_times_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop times of every readable archive into one typed table."""
    return read_member(
        read_table(spark, data_dir, "timetable_archives"), "stop_times", "archive_id"
    )


def gtfs_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in every readable archive that permissive parsing converts to null."""
    chunks = unpack_readable(
        read_table(spark, data_dir, "timetable_archives"),
        "archive_id",
        tables=_TYPED_COLUMNS,
    )
    return rejected_values(repartition_chunks(chunks), "archive_id")


def gtfs_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column types that schema inference would choose, and how they drift between exports."""
    return schema_drift(read_table(spark, data_dir, "timetable_archives"))
