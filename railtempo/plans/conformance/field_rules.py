"""Validation rules for individual field values and referential integrity between files.

The rules run on the distinct values of each column, so one query plan covers all files and a frequently referenced
stop is only a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtempo.plans.conformance.findings import DOWNLOAD_ID, check, error, warning
from railtempo.plans.conformance.opened import Timetables
from railtempo.plans.conformance.values import FIELD_TYPES, parsed

# Passenger-facing name columns.
_NAME_COLUMNS = (
    "agency_name",
    "route_long_name",
    "stop_headsign",
    "stop_name",
    "trip_headsign",
)


def _qualified_field_name() -> Column:
    return F.concat_ws(".", "table_name", "column_name")


def check_values(timetables: Timetables) -> DataFrame:
    """Check for values that are missing, of the wrong type, out of range or badly formatted."""
    parse_failed = F.coalesce(
        *(
            F.when(
                F.col("kind") == field_type, parsed(F.col("value"), field_type).isNull()
            )
            for field_type in FIELD_TYPES
        )
    )
    # Failed casts are slow, so only cast values that look numeric.
    numeric_value = F.when(F.isnotnull("least_value"), parsed(F.col("value"), "number"))
    return check(
        timetables.values.withColumns({"unfit": parse_failed, "number": numeric_value}),
        _qualified_field_name(),
        error("missing_required_value", "is_required AND value IS NULL"),
        error("invalid_value", "value IS NOT NULL AND unfit"),
        error("out_of_range", "number NOT BETWEEN least_value AND greatest_value"),
        error("unknown_code", "NOT array_contains(codes, value)"),
        error("control_character", r"kind = 'text' AND value RLIKE r'\p{Cntrl}'"),
        error(
            "markup_in_value",
            r"kind = 'text' AND id_name IS NULL AND value RLIKE r'</?[a-zA-Z][^<>]*+>|&#?\w++;'",
        ),
        warning(
            "surrounding_spaces",
            "kind = 'text' AND codes IS NULL AND value != trim(value)",
        ),
        warning("id_not_ascii", r"defines AND value RLIKE r'\P{ASCII}'"),
        warning(
            "name_in_capitals",
            rf"column_name IN {_NAME_COLUMNS} AND value = upper(value) AND value RLIKE r'\pL{{5}}'",
        ),
        example="value",
        weight="copies",
    )


def check_ids(timetables: Timetables) -> DataFrame:
    """Check for duplicate primary keys, dangling foreign keys and unused IDs."""
    # Each window partition has at most one row per column in the specification.
    id_window = Window.partitionBy(DOWNLOAD_ID, "id_name", "value")
    ids = timetables.values.filter(
        "value IS NOT NULL AND (is_key OR id_name IS NOT NULL)"
    ).withColumns(
        {
            "is_defined": F.bool_or("defines").over(id_window),
            "has_trips": F.bool_or(F.col("table_name") == "trips").over(id_window),
        }
    )
    return check(
        ids,
        _qualified_field_name(),
        error("repeated_key", "is_key AND copies > 1"),
        error("dangling_id", "id_name IS NOT NULL AND NOT is_defined"),
        warning(
            "unused_id",
            "defines AND id_name IN ('route_id', 'service_id', 'shape_id') AND NOT has_trips",
        ),
        example="value",
        weight="copies",
    )
