"""Export the timetable as GTFS CSV for other tools to load, with unique keys and referential integrity."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from railtempo.jobs.gold import make_source_reader
from railtempo.operators.joins import lookup_join
from railtempo.operators.parallel import side_by_side
from railtempo.schemas import DATE, DOUBLE, GTFS_KEYS, GTFS_TABLES, TEXT, struct
from railtempo.storage.lake import Lake
from railtempo.storage.scratch import materialize
from railtempo.storage.tables import PartitionedTable

ROWS_PER_FILE = 200_000

# Each table's foreign keys and the tables they reference. A value must match the first key column of a valid row.
_FOREIGN_KEYS = {
    "routes": {"agency_id": "agency"},
    "trips": {"route_id": "routes", "service_id": "calendar_dates"},
    "stop_times": {"trip_id": "trips", "stop_id": "stops"},
    "transfers": {"from_stop_id": "stops", "to_stop_id": "stops"},
}
_NULLABLE_FOREIGN_KEYS = {"agency_id"}
# Matches one CSV record and its trailing newline. A newline inside quotes is part of the value.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def dropped_rows(lake: Lake) -> PartitionedTable:
    """Return the table of rows dropped by the last export, stored as CSV lines with their table name and `reason`."""
    schema = struct(table_name=TEXT, reason=TEXT, line=TEXT)
    return PartitionedTable(
        lake.spark, f"{lake.root}/export/dropped", schema, ["table_name"]
    )


def _get_export_path(lake: Lake, table: str) -> str:
    return f"{lake.root}/export/gtfs/{table}.txt"


def _nullify_invalid(field: StructField) -> Column:
    value = F.col(field.name)
    is_valid = {TEXT: value != "", DOUBLE: F.abs(value) < float("inf")}.get(
        field.dataType, F.lit(True)
    )
    return F.when(is_valid, value).alias(field.name)


def _to_csv_line(table: str) -> Column:
    def format_field(field: StructField) -> Column:
        value = F.col(field.name)
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        formats = {
            TEXT: F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value),
            DOUBLE: F.format_string("%.6f", value),
            DATE: F.replace(value.cast("string"), F.lit("-")),
        }
        return F.when(
            value.isNotNull(), formats.get(field.dataType, value.cast("string"))
        ).otherwise("")

    return F.concat_ws(",", *map(format_field, GTFS_TABLES[table])).alias("line")


def _split_valid_rows(
    table: str, rows: DataFrame, earlier: Mapping[str, Future]
) -> tuple[DataFrame, DataFrame]:
    """Validate and deduplicate a table, and return its valid rows and its dropped rows."""
    schema = GTFS_TABLES[table]
    key_cols = GTFS_KEYS[table]
    rows = rows.select(*map(_nullify_invalid, schema))
    reasons = [F.when(F.isnull(name), f"null_{name}") for name in key_cols]
    for name, referenced_table in _FOREIGN_KEYS.get(table, {}).items():
        valid_ids = (
            earlier[referenced_table]
            .result()[0]
            .select(GTFS_KEYS[referenced_table][0], F.lit(True))
            .toDF(name, f"known_{name}")
        )
        rows = lookup_join(rows, valid_ids.distinct(), name, "left")
        is_allowed_null = F.isnull(name) & F.lit(name in _NULLABLE_FOREIGN_KEYS)
        reasons.append(
            F.when(F.isnull(f"known_{name}") & ~is_allowed_null, f"unknown_{name}")
        )
    validated = materialize(
        rows.select(
            *schema.names, F.coalesce(*reasons, F.lit(None).cast(TEXT)).alias("reason")
        )
    )

    deduped = valid = validated.filter("reason IS NULL").drop("reason")
    if key_cols:
        deduped = materialize(
            valid.groupBy(*key_cols)
            .agg(F.max(F.struct(*schema.names)).alias("row"))
            .select("row.*")
        )
    dropped = validated.dropna(subset="reason").union(
        valid.exceptAll(deduped).withColumn("reason", F.lit("repeated_key"))
    )
    if table == "stops":
        parents = deduped.select(
            F.col("stop_id").alias("parent_station"),
            F.col("stop_id").alias("known_parent"),
        )
        deduped = lookup_join(deduped, parents, "parent_station", "left").withColumn(
            "parent_station", F.col("known_parent")
        )
    return deduped, dropped.select(
        F.lit(table).alias("table_name"), "reason", _to_csv_line(table)
    )


def _write_csv(lake: Lake, table: str, cleaned: Future, rows_per_file: int) -> None:
    rows = cleaned.result()[0]
    header = ",".join(GTFS_TABLES[table].names)
    # The low 33 bits are the row index within a task, which starts a new file every `rows_per_file` rows.
    is_first_in_file = F.monotonically_increasing_id() % (1 << 33) % rows_per_file == 0
    lines = rows.select(
        F.concat(
            F.when(is_first_in_file, f"{header}\n").otherwise(""), _to_csv_line(table)
        )
    )
    if rows.isEmpty():
        lines = lake.spark.range(1, numPartitions=1).select(F.lit(header))
    lines.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(
        _get_export_path(lake, table)
    )


def export_timetable(
    lake: Lake, tables: Callable[[str], DataFrame], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite each `export/gtfs/<table>.txt/` directory with CSV files with headers, and return the written lines.

    Rows with a null key column or a foreign key that matches no valid row are dropped. The rest are deduplicated
    by key, keeping the row that sorts last. A parent station that isn't exported is left empty. Empty strings and
    non-finite numbers are treated as null.
    """
    cleaned: dict[str, Future] = {}
    with side_by_side(lake.spark) as submit:
        for table in GTFS_KEYS:
            cleaned[table] = submit(
                _split_valid_rows, table, tables(table), dict(cleaned)
            )
        write_futures = [
            submit(_write_csv, lake, table, future, rows_per_file)
            for table, future in cleaned.items()
        ]
        dropped_rows(lake).replace(
            reduce(DataFrame.union, (future.result()[1] for future in cleaned.values()))
        )
        for write_future in write_futures:
            write_future.result()
    return read_exported_lines(lake)


def read_exported_lines(lake: Lake) -> DataFrame:
    """Read each data `line` back from the exported files, along with its `member` name."""

    def read_table_lines(table: str) -> DataFrame:
        records = F.posexplode(
            F.regexp_extract_all("value", F.lit(_CSV_RECORD_PATTERN), 1)
        ).alias("place", "line")
        lines = (
            lake.spark.read.text(_get_export_path(lake, table), wholetext=True)
            .select(records)
            .filter("place > 0")
        )
        return lines.select(F.lit(f"{table}.txt").alias("member"), "line")

    return reduce(DataFrame.union, map(read_table_lines, GTFS_TABLES))


def timetable_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and export the full timetable, and return the lines of the written files."""
    return export_timetable(Lake.temporary(spark), make_source_reader(spark, data_dir))
