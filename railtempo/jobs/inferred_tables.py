"""Infer schemas and write typed tables for CSV members that have no declared schema, such as `shapes`."""

import re
from collections.abc import Sequence
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtempo.functions.csv_values import (
    INFERRED_TYPES,
    split_line,
    empty_to_null,
    infer_type_index,
    parse_value,
)
from railtempo.operators.joins import lookup_join
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.downloads.archives import INFERENCE_ROWS
from railtempo.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct
from railtempo.sources.members import column_names, data_lines, extra_column_positions
from railtempo.storage.lake import Lake, MissingInputError
from railtempo.storage.scratch import materialize
from railtempo.storage.tables import Table, empty_dataframe

_LINEAGE_SCHEMA = struct(network_id=LONG, run_date=DATE, row_no=LONG)
_MEMBER_KEYS = ["network_id", "run_date", "table_name"]
_TYPES_BY_NAME = {data_type.simpleString(): data_type for data_type in INFERRED_TYPES}
_VALUE_SCHEMA = struct(
    column_name=TEXT,
    column_type=TEXT,
    bigint_value=LONG,
    double_value=DOUBLE,
    string_value=TEXT,
)


def _infer_columns(chunks: DataFrame, sample_size: int) -> DataFrame:
    """Infer the narrowest type for each table's named columns from the first `sample_size` rows of every member."""
    remaining_rows = (sample_size - F.col("rows_before")).cast("int")
    values = (
        chunks.filter(F.col("rows_before") < sample_size)
        .withColumns(
            {"names": column_names(), "lines": F.slice(data_lines(), 1, remaining_rows)}
        )
        .withColumn("places", extra_column_positions(F.col("names")))
        .select("table_name", "places", F.explode_outer("lines").alias("line"))
        .withColumn("values", split_line(F.col("line")))
        .select("table_name", "values", F.inline_outer("places"))
    )
    widest_type_index = F.max(infer_type_index(empty_to_null(F.get("values", "place"))))
    return values.groupBy("table_name", F.col("name").alias("column_name")).agg(
        F.min("place").alias("position"),
        F.coalesce(
            F.get(F.lit(list(_TYPES_BY_NAME)), widest_type_index),
            F.lit(TEXT.simpleString()),
        ).alias("column_type"),
    )


def _collect_columns_by_table(columns: DataFrame) -> dict[str, list[Row]]:
    """Return each table's named columns in order. Only schema metadata is collected to the driver, not table data."""
    rows = sorted(
        columns.collect(),
        key=lambda row: (row.table_name, row.position or 0, row.column_name or ""),
    )
    return {
        name: [row for row in group if row.column_name]
        for name, group in groupby(rows, lambda row: row.table_name)
    }


def _parse_rows(chunks: DataFrame, columns: Sequence[Row]) -> DataFrame:
    positions = F.array(
        *(
            (F.array_position("names", column.column_name) - 1).cast("int")
            for column in columns
        )
    )
    lines = (
        chunks.withColumn("names", column_names())
        .select(
            "network_id",
            "run_date",
            "rows_before",
            positions.alias("places"),
            data_lines().alias("lines"),
        )
        .select(
            "network_id",
            "run_date",
            "rows_before",
            "places",
            F.posexplode("lines").alias("before", "line"),
        )
    )
    typed_cols = (
        parse_value(
            empty_to_null(F.get("values", F.col("places")[index])),
            _TYPES_BY_NAME[column.column_type],
        )
        for index, column in enumerate(columns)
    )
    row_no = F.col("rows_before") + F.col("before") + 1
    return lines.withColumn("values", split_line(F.col("line"))).select(
        "network_id", "run_date", row_no, *typed_cols
    )


class InferredTables:
    """A directory with one Parquet table per member name, and a `catalog` of the current tables and their columns.

    Each row has its `network_id`, `run_date` and `row_no` within its member, followed by the CSV columns in order.
    Spark column names are case-insensitive, so a name that collides with an earlier one gets a `_` suffix.
    """

    def __init__(self, lake: Lake, folder: str):
        self.spark = lake.spark
        self.path = f"{lake.root}/{folder}"
        catalog_schema = struct(
            table_name=TEXT, position=INT, column_name=TEXT, column_type=TEXT
        )
        self.catalog = lake.snapshots(f"{folder}/catalog", catalog_schema)

    def replace(self, chunks: DataFrame, sample_size: int = INFERENCE_ROWS) -> None:
        """Rebuild the tables from the given member chunks, skipping members that aren't valid UTF-8."""
        binary_members = materialize(
            chunks.filter(~F.is_valid_utf8(F.col("content").cast("string"))).select(
                *_MEMBER_KEYS
            )
        )
        text_chunks = lookup_join(chunks, binary_members, _MEMBER_KEYS, "left_anti")
        inferred_columns = materialize(_infer_columns(text_chunks, sample_size))

        def write_table(name: str, columns: Sequence[Row]) -> None:
            table = self._table(name, columns)
            table.replace(
                _parse_rows(
                    text_chunks.filter(F.col("table_name") == name), columns
                ).toDF(*table.schema.names)
            )

        run_in_parallel(
            self.spark,
            *(
                partial(write_table, *entry)
                for entry in _collect_columns_by_table(inferred_columns).items()
            ),
        )
        self.catalog.commit(inferred_columns)

    def read(self, name: str) -> DataFrame:
        """Read a table by its member name. Raises `MissingInputError` if it isn't in the catalog."""
        if name not in (
            columns_by_table := _collect_columns_by_table(self.catalog.read())
        ):
            raise MissingInputError(
                f"no table {name!r} has been written to {self.path}"
            )
        return self._table(name, columns_by_table[name]).read()

    def values(self) -> DataFrame:
        """Unpivot all tables to one row per non-null value, with each value in the column for its type."""

        def unpivot_table(name: str, columns: Sequence[Row]) -> DataFrame:
            def build_value_struct(index: int, column: Row) -> Column:
                typed_cols = (
                    (
                        F.col(f"c{index}")
                        if type_name == column.column_type
                        else F.lit(None)
                    )
                    for type_name in _TYPES_BY_NAME
                )
                return F.struct(
                    F.lit(column.column_name), F.lit(column.column_type), *typed_cols
                ).cast(_VALUE_SCHEMA)

            df = (
                self._table(name, columns)
                .read()
                .toDF(
                    *_LINEAGE_SCHEMA.names,
                    *(f"c{index}" for index in range(len(columns))),
                )
            )
            entries = F.inline(
                F.array(*map(build_value_struct, range(len(columns)), columns))
            )
            return df.select("network_id", "run_date", F.lit(name), "row_no", entries)

        key_schema = struct(
            network_id=LONG, run_date=DATE, table_name=TEXT, row_no=LONG
        )
        empty_df = empty_dataframe(
            self.spark, StructType([*key_schema, *_VALUE_SCHEMA])
        )
        tables = (
            unpivot_table(name, columns)
            for name, columns in _collect_columns_by_table(self.catalog.read()).items()
            if columns
        )
        return reduce(DataFrame.union, tables, empty_df).dropna(
            "all", subset=_VALUE_SCHEMA.names[2:]
        )

    def _table(self, name: str, columns: Sequence[Row]) -> Table:
        schema = struct(_LINEAGE_SCHEMA)
        for column in columns:
            stored_name = column.column_name
            while stored_name.lower() in map(str.lower, schema.names):
                stored_name += "_"
            schema.add(stored_name, _TYPES_BY_NAME[column.column_type])
        # Sanitize the member name for use in a path, and append a hash so that sanitized names don't collide.
        folder = f"{re.sub('[^A-Za-z0-9]+', '-', name)[:64]}-{sha256(name.encode()).hexdigest()[:12]}"
        return Table(self.spark, f"{self.path}/{folder}", schema)
