"""Parse each download once and materialize the tables used by the validation rules."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtempo.functions.csv_values import split_line, empty_to_null
from railtempo.functions.geo import position
from railtempo.operators.parallel import run_in_parallel
from railtempo.plans.conformance.findings import DOWNLOAD_ID
from railtempo.plans.conformance.specification import (
    FILE_SPECS,
    ZONES_FILE,
    get_enum_values,
    iter_field_specs,
    get_field_type,
)
from railtempo.plans.conformance.values import NON_STRING_FIELD_TYPES, parsed
from railtempo.sources.archives import check_archives, unpack
from railtempo.sources.downloads import readable, with_content
from railtempo.sources.feed import check_blobs, decode_whole_entities
from railtempo.sources.members import (
    column_names,
    data_lines,
    parse_string_columns,
    repartition_chunks,
)
from railtempo.storage.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class Timetables:
    """The parsed contents of all fetched timetable archives.

    `downloads` has one validation result per archive, `pieces` holds the chunks of the standard CSV files, and `zones`
    holds the chunks of the GeoJSON files, if any. `values` has value counts per download and column, joined with the
    column's specification. `stop_places` has one row per download and stop ID.
    """

    downloads: DataFrame
    pieces: DataFrame
    zones: DataFrame | None
    values: DataFrame
    stored_tables: Mapping[str, DataFrame]
    stop_places: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return a file's rows as string columns, plus parsed numbers, dates and times in the `typed` struct."""
        return (
            self.stored_tables[name]
            if name in self.stored_tables
            else _parse_rows(self.pieces.limit(0), name)
        )

    def by_id(self, name: str, key: str, *columns: str | Column) -> DataFrame:
        """Return a table deduplicated by download and ID, so duplicate IDs don't inflate other findings in joins."""
        return _deduplicate_by_id(self.table(name), key, *columns)

    def places(self, key: str, alias: str) -> DataFrame:
        """Return stop IDs as `key`, with a struct `alias` of `location_type` and `position` (each null if invalid)."""
        return self.stop_places.toDF(DOWNLOAD_ID, key, alias)


@dataclass(frozen=True)
class Feeds:
    """All fetched feeds: one validation result per feed in `downloads`, and the decoded `entities` of readable feeds."""

    downloads: DataFrame
    entities: DataFrame


def split_lines(chunks: DataFrame, **chunk_columns: Column) -> DataFrame:
    """Explode chunks into one row per data `line`, with its parsed `values`.

    `chunk_columns` are computed once per chunk and can reference the header's `names`.
    """
    passthrough_columns = [DOWNLOAD_ID, "table_name", *chunk_columns]
    return (
        chunks.filter(F.col("part") > 0)
        .withColumn("names", column_names())
        .withColumns({**chunk_columns, "lines": data_lines()})
        .select(*passthrough_columns, F.explode("lines").alias("line"))
        .withColumn("values", split_line(F.col("line")))
    )


def _deduplicate_by_id(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    min_record = F.min(F.struct(*columns)).alias("least")
    return (
        df.dropna(subset=key)
        .groupBy(DOWNLOAD_ID, key)
        .agg(min_record)
        .select(DOWNLOAD_ID, key, "least.*")
    )


def _stop_locations(stops: DataFrame) -> DataFrame:
    location_type = F.coalesce("location_type", F.lit("0"))
    location = F.struct(
        F.when(
            location_type.isin(get_enum_values("location_type")), location_type
        ).alias("location_type"),
        position("typed.stop_lat", "typed.stop_lon").alias("position"),
    )
    return _deduplicate_by_id(stops, "stop_id", location.alias("place"))


def _value_counts(chunks: DataFrame) -> DataFrame:
    # The specification has about 200 fields regardless of data volume. Shuffle only field numbers, not their metadata.
    field_specs = [
        field | {"field_number": number}
        for number, field in enumerate(iter_field_specs(), 1)
    ]
    qualified_names = F.split(
        F.lit(
            " ".join(
                f"{field['table_name']}.{field['column_name']}" for field in field_specs
            )
        ),
        " ",
    )

    def get_field_number(name: Column, index: Column) -> Column:
        is_first_occurrence = F.array_position("names", name) == index + 1
        return F.when(
            is_first_occurrence,
            F.array_position(qualified_names, F.concat_ws(".", "table_name", name)),
        )

    counts = (
        split_lines(chunks, field_number=F.transform("names", get_field_number))
        .select(DOWNLOAD_ID, F.inline(F.arrays_zip("field_number", "values")))
        .filter("field_number > 0")
        .groupBy(
            DOWNLOAD_ID, "field_number", empty_to_null(F.col("values")).alias("value")
        )
        .agg(F.count("*").alias("copies"))
    )
    field_metadata = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist(field_specs)
    )
    return counts.join(F.broadcast(field_metadata), "field_number").drop("field_number")


def _parse_rows(chunks: DataFrame, table: str) -> DataFrame:
    field_types = {
        column: get_field_type(column).name for column in FILE_SPECS[table].columns
    }
    typed_columns = [
        parsed(F.col(column), field_type).alias(column)
        for column, field_type in field_types.items()
        if field_type in NON_STRING_FIELD_TYPES
    ]
    raw_rows = parse_string_columns(
        chunks.filter(F.col("table_name") == table), list(field_types)
    )
    return (
        raw_rows.withColumn("typed", F.struct(*typed_columns))
        if typed_columns
        else raw_rows
    )


def open_archives(archives: DataFrame, tables: Collection[str]) -> Timetables:
    """Validate and unpack the archives, and materialize the requested `tables` present in at least one of them."""
    archives = archives.withColumnRenamed("archive_id", DOWNLOAD_ID)
    checked_archives = materialize(check_archives(archives).drop("content"))
    readable_archives = with_content(readable(checked_archives), archives, DOWNLOAD_ID)
    chunks = unpack(
        readable_archives, DOWNLOAD_ID, "run_date", tables=[*FILE_SPECS, ZONES_FILE]
    )
    chunks, available_tables = materialize_with_metric(
        repartition_chunks(chunks), F.collect_set("table_name")
    )
    csv_chunks = chunks.filter(F.col("table_name") != ZONES_FILE)
    zone_chunks = (
        chunks.filter(F.col("table_name") == ZONES_FILE)
        if ZONES_FILE in available_tables
        else None
    )

    def materialize_table(table: str) -> DataFrame:
        return materialize(_parse_rows(csv_chunks, table))

    selected_tables = [table for table in tables if table in available_tables]
    value_counts, *table_dfs = run_in_parallel(
        archives.sparkSession,
        lambda: materialize(_value_counts(csv_chunks)),
        *(partial(materialize_table, table) for table in selected_tables),
    )
    stored_tables = dict(zip(selected_tables, table_dfs))
    stops = (
        stored_tables["stops"]
        if "stops" in stored_tables
        else _parse_rows(csv_chunks.limit(0), "stops")
    )
    return Timetables(
        checked_archives,
        csv_chunks,
        zone_chunks,
        value_counts,
        stored_tables,
        materialize(_stop_locations(stops)),
    )


def decode_blobs(blobs: DataFrame) -> Feeds:
    """Validate the blobs and decode the readable ones. Entities that fail to decode are flagged as `malformed`."""
    blobs = blobs.withColumnRenamed("blob_id", DOWNLOAD_ID)
    checked_blobs = materialize(
        check_blobs(blobs).withColumn("digest", F.sha2("content", 256)).drop("content")
    )
    entities = decode_whole_entities(
        with_content(readable(checked_blobs), blobs, DOWNLOAD_ID), DOWNLOAD_ID
    ).select(
        DOWNLOAD_ID,
        "feed_ts",
        "incrementality",
        F.isnull("entity").alias("malformed"),
        "entity.*",
    )
    return Feeds(checked_blobs, materialize(entities))
