"""Cross-row validation rules for agencies, routes, stations and service calendars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.geo import distance_m
from railtempo.operators.joins import lookup_join
from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    check,
    union_findings,
    error,
    warning,
)
from railtempo.plans.conformance.opened import Timetables
from railtempo.plans.conformance.row_rules import (
    BOARDING_AREA,
    ENTRANCE,
    MIN_DAYS_AHEAD,
    NODE,
    PLATFORM,
    STATION,
)
from railtempo.plans.conformance.specification import FILE_SPECS, WEEKDAYS

MAX_METRES_FROM_PARENT = 1_000
MAX_TRANSFER_METRES = 10_000


def check_publishers(timetables: Timetables) -> DataFrame:
    """Check for inconsistent time zones, missing agency IDs in multi-agency timetables, and multiple `feed_info` rows."""
    agency_stats = (
        timetables.table("agency")
        .groupBy(DOWNLOAD_ID)
        .agg(
            F.count("*").alias("agencies"),
            F.min("agency_timezone").alias("zone"),
            F.max("agency_timezone").alias("other"),
        )
    )

    def find_missing_agency_ids(table: str) -> DataFrame:
        return (
            timetables.table(table)
            .filter("agency_id IS NULL")
            .select(DOWNLOAD_ID, F.lit(f"{table}.agency_id"))
        )

    missing_ids = union_findings(
        *map(find_missing_agency_ids, ["agency", "routes", "fare_attributes"])
    ).toDF(DOWNLOAD_ID, "field")
    feed_info_counts = (
        timetables.table("feed_info")
        .groupBy(DOWNLOAD_ID)
        .agg(F.count("*").alias("copies"))
    )
    return union_findings(
        check(
            agency_stats,
            "agency.agency_timezone",
            error("time_zones_differ", "zone != other"),
            example="other",
        ),
        check(
            lookup_join(missing_ids, agency_stats, DOWNLOAD_ID),
            F.col("field"),
            error("missing_required_value", "agencies > 1"),
        ),
        check(
            feed_info_counts,
            "feed_info",
            error("more_than_one_row", "copies > 1"),
            weight="copies",
        ),
    )


def check_route_names(timetables: Timetables) -> DataFrame:
    """Check for distinct routes with the same agency, route type and names."""
    route_counts = (
        timetables.table("routes")
        .dropna(how="all", subset=["route_short_name", "route_long_name"])
        .groupBy(
            DOWNLOAD_ID,
            "agency_id",
            "route_type",
            "route_short_name",
            "route_long_name",
        )
        .agg(
            F.count_distinct("route_id").alias("routes"),
            F.min("route_id").alias("route_id"),
        )
    )
    return check(
        route_counts,
        "routes",
        warning("repeated_route_name", "routes > 1"),
        example="route_id",
        weight="routes",
    )


def check_stations(timetables: Timetables) -> DataFrame:
    """Check for stops whose parent has the wrong location type or is too far away, and for unused stops and stations."""
    stop_usage = (
        timetables.values.filter("id_name = 'stop_id' AND NOT defines")
        .groupBy(DOWNLOAD_ID, F.col("value").alias("stop_id"))
        .agg(
            F.bool_or(
                F.col("table_name").isin("stop_times", "location_group_stops")
            ).alias("has_calls"),
            F.bool_or(F.col("table_name") == "stops").alias("has_children"),
        )
    )
    stops = lookup_join(
        timetables.table("stops"), stop_usage, [DOWNLOAD_ID, "stop_id"], "left"
    )
    return check(
        _with_endpoints(timetables, stops, "stop_id", "parent_station"),
        "stops",
        error(
            "wrong_kind_of_parent",
            f"CASE WHEN here.location_type IN ({PLATFORM}, {ENTRANCE}, {NODE}) THEN there.location_type != {STATION} "
            f"WHEN here.location_type = {BOARDING_AREA} THEN there.location_type != {PLATFORM} END",
        ),
        warning("far_from_parent", f"metres > {MAX_METRES_FROM_PARENT}"),
        warning(
            "stop_without_calls",
            f"here.location_type = {PLATFORM} AND has_calls IS NOT TRUE",
        ),
        warning(
            "station_without_stops",
            f"here.location_type = {STATION} AND has_children IS NOT TRUE",
        ),
        example="stop_id",
    )


def _with_endpoints(
    timetables: Timetables, df: DataFrame, from_column: str, to_column: str
) -> DataFrame:
    """Join the locations for two stop ID columns as `here` and `there`, and add the distance between them as `metres`."""
    for join_key, alias in ((from_column, "here"), (to_column, "there")):
        df = lookup_join(
            df, timetables.places(join_key, alias), [DOWNLOAD_ID, join_key], "left"
        )
    return df.withColumn(
        "metres", distance_m(F.col("here.position"), F.col("there.position"))
    )


def check_transfers(timetables: Timetables) -> DataFrame:
    """Check for transfers whose endpoints are not platforms or stations, or are too far apart to walk."""
    disallowed_types = f"({ENTRANCE}, {NODE}, {BOARDING_AREA})"
    return check(
        _with_endpoints(
            timetables, timetables.table("transfers"), "from_stop_id", "to_stop_id"
        ),
        "transfers",
        error(
            "wrong_kind_of_stop",
            f"here.location_type IN {disallowed_types} OR there.location_type IN {disallowed_types}",
        ),
        warning("transfer_too_far", f"metres > {MAX_TRANSFER_METRES}"),
        example="from_stop_id",
    )


def check_pathways(timetables: Timetables) -> DataFrame:
    """Check for pathways that start or end at a station rather than a location within it."""
    return check(
        _with_endpoints(
            timetables, timetables.table("pathways"), "from_stop_id", "to_stop_id"
        ),
        "pathways",
        error(
            "wrong_kind_of_stop",
            f"{STATION} IN (here.location_type, there.location_type)",
        ),
        example="pathway_id",
    )


def check_translations(timetables: Timetables) -> DataFrame:
    """Check for translations that reference a field outside the specification, or a nonexistent record or value."""
    spec_fields = [
        f"{table}.{column}"
        for table, spec in FILE_SPECS.items()
        for column in spec.columns
    ]
    key_by_table = F.create_map(
        *(
            F.lit(item)
            for table, spec in FILE_SPECS.items()
            if spec.key
            for item in (table, spec.key[0])
        )
    )
    has_record_id = F.col("record_id").isNotNull()
    qualified_name = F.concat("table_name", F.lit("."), "field_name")
    targets = timetables.table("translations").withColumns(
        {
            "is_field": F.find_in_set(qualified_name, F.lit(",".join(spec_fields))) > 0,
            "column_name": F.when(
                has_record_id, key_by_table[F.col("table_name")]
            ).otherwise(F.col("field_name")),
            "value": F.coalesce("record_id", "field_value"),
        }
    )
    join_keys = [DOWNLOAD_ID, "table_name", "column_name", "value"]
    return check(
        lookup_join(
            targets, timetables.values.select(*join_keys, "copies"), join_keys, "left"
        ),
        "translations",
        warning("translation_of_unknown_field", "NOT is_field"),
        error(
            "translation_of_nothing",
            "is_field AND value IS NOT NULL AND copies IS NULL",
        ),
        example="concat_ws(' ', table_name, field_name, value)",
    )


def check_services(timetables: Timetables) -> DataFrame:
    """Check for services that never run or have expired, and timetables that don't cover the week after the fetch date."""
    service_key = [DOWNLOAD_ID, "run_date", "service_id"]
    calendar = timetables.table("calendar").selectExpr(
        *service_key,
        f"'1' IN ({', '.join(WEEKDAYS.split())}) AS runs",
        "typed.end_date AS last_day",
    )
    calendar_dates = timetables.table("calendar_dates").selectExpr(
        *service_key, "exception_type != '2'", "typed.date"
    )
    services = (
        calendar.union(calendar_dates)
        .groupBy(*service_key)
        .agg(
            F.bool_or("runs").alias("runs"),
            F.max(F.when(F.col("runs"), F.col("last_day"))).alias("last_day"),
        )
    )
    return union_findings(
        check(
            services,
            "calendar",
            warning("service_never_runs", "NOT runs"),
            warning("service_expired", "last_day < run_date"),
            example="service_id",
        ),
        check(
            services.groupBy(DOWNLOAD_ID, "run_date").agg(
                F.max("last_day").alias("last_day")
            ),
            "calendar",
            warning(
                "all_service_ends_soon",
                f"datediff(last_day, run_date) < {MIN_DAYS_AHEAD}",
            ),
            example="last_day",
        ),
    )
