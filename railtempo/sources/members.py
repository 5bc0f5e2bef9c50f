"""Parse the CSV members of timetable archives into typed tables, using only native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.csv_values import split_line, parse_value
from railtempo.schemas import GTFS_TABLES, TEXT
from railtempo.sources.archives import CHUNK_SCHEMA, unpack_readable


def _origin_columns(chunks: DataFrame) -> list[str]:
    return [name for name in chunks.columns if name not in CHUNK_SCHEMA.names]


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Rebalance newly extracted chunks evenly across partitions, regardless of their source archive."""
    return chunks.hint("rebalance", *_origin_columns(chunks), "member", "part")


def column_names() -> Column:
    """Return the column names from a chunk's header."""
    return split_line(F.col("header"))


def data_lines() -> Column:
    """Return a chunk's data lines as an array."""
    text = F.replace(F.col("content").cast("string"), F.lit("\r\n"), F.lit("\n"))
    return F.when(F.col("part") > 0, F.array_remove(F.split(text, "\n"), ""))


def extra_column_positions(names: Column, *known_cols: str) -> Column:
    """Return the `name` and first zero-based index (`place`) of each non-empty header name not in `known_cols`."""
    return F.transform(
        F.array_except(names, F.lit(["", *known_cols])),
        lambda name: F.struct(
            name.alias("name"),
            (F.array_position(names, name) - 1).cast("int").alias("place"),
        ),
    )


def parse_string_columns(
    chunks: DataFrame, columns: list[str], extras: bool = False
) -> DataFrame:
    """Parse each data line into a row of string `columns`, resolved against its own file's header.

    With `extras`, add an `extras` map with the values of all other columns. It is null for files that have none.
    """
    origin_cols = _origin_columns(chunks)
    # Resolve column positions once per chunk. A missing column has position -1, for which `get` returns null.
    position_cols = [
        F.expr(f"int(array_position(_names, '{name}')) - 1 AS `{name}`")
        for name in columns
    ]
    exprs = [f"nullif(get(_values, `{name}`), '') AS `{name}`" for name in columns]
    if extras:
        position_cols.append(
            extra_column_positions(F.col("_names"), *columns).alias("_others")
        )
        entries = "transform(_others, other -> struct(other.name, get(_values, other.place) AS text))"
        exprs.append(
            f"if(size(_others) > 0, map_from_entries(filter({entries}, e -> e.text != '')), NULL) AS extras"
        )
    return (
        chunks.filter(F.col("part") > 0)
        .withColumn("_names", column_names())
        .select(*origin_cols, *position_cols, data_lines().alias("_lines"))
        .withColumn("_line", F.explode("_lines"))
        .withColumn("_values", split_line(F.col("_line")))
        .selectExpr(*origin_cols, *exprs)
    )


def parse_table(chunks: DataFrame, table: str, extras: bool = False) -> DataFrame:
    """Parse a GTFS table using its declared schema. Missing, empty or invalid values become null."""
    schema = GTFS_TABLES[table]
    casts = {
        field.name: parse_value(F.col(field.name), field.dataType)
        for field in schema
        if field.dataType != TEXT
    }
    return parse_string_columns(
        chunks.filter(F.col("table_name") == table), schema.names, extras
    ).withColumns(casts)


def read_member(archives: DataFrame, table: str, *keep_cols: str) -> DataFrame:
    """Read one GTFS table from the valid archives, passing through `keep_cols`."""
    return parse_table(
        repartition_chunks(unpack_readable(archives, *keep_cols, tables=[table])), table
    )
