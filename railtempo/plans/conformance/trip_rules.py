"""Validation rules for trip stop sequences, shapes and overlapping time periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR, MINUTE
from railtempo.functions.geo import distance_m
from railtempo.operators.joins import lookup_join
from railtempo.operators.ordered import (
    with_running_aggregates,
    has_large_group,
    running_last,
    running_max,
)
from railtempo.plans.conformance.findings import (
    DOWNLOAD_ID,
    check,
    union_findings,
    error,
    warning,
)
from railtempo.plans.conformance.opened import Timetables
from railtempo.plans.conformance.row_rules import BOARDING_AREA, ENTRANCE, NODE, STATION
from railtempo.storage.scratch import materialize

# Maximum plausible average speed between two stops, in km/h, for each `route_type`.
MAX_SPEED_BY_ROUTE_TYPE = {
    "0": 100,
    "1": 150,
    "2": 500,
    "3": 150,
    "4": 80,
    "5": 30,
    "6": 50,
    "7": 50,
    "11": 150,
    "12": 150,
}


def _sequence_stop_times(timetables: Timetables, trips: DataFrame) -> DataFrame:
    """Return one row per trip and stop sequence, with its location type and aggregates over the preceding stops."""
    trip_key = [DOWNLOAD_ID, "trip_id"]
    time_columns = ["arrival_time", "departure_time"]
    stop_times = timetables.table("stop_times").filter(
        "trip_id IS NOT NULL AND typed.stop_sequence IS NOT NULL"
    )
    is_timed = (
        F.coalesce(*time_columns, "start_pickup_drop_off_window")
        .isNotNull()
        .alias("is_timed")
    )
    typed_columns = (
        f"typed.{name}"
        for name in ("stop_sequence", *time_columns, "shape_dist_traveled")
    )
    stop_times = stop_times.select(*trip_key, "stop_id", is_timed, *typed_columns)
    with_stops = lookup_join(
        stop_times,
        timetables.places("stop_id", "stop"),
        [DOWNLOAD_ID, "stop_id"],
        "left",
    )
    # Unless a trip is too large for one task, the groupBy, join and running aggregates share a single shuffle.
    is_skewed = has_large_group(stop_times, trip_key)
    trip_stops = (
        (with_stops if is_skewed else with_stops.repartition(*trip_key))
        .groupBy(*trip_key, "stop_sequence")
        .agg(
            F.count("*").alias("copies"),
            F.min_by("stop", "stop_id").alias("stop"),
            F.min("arrival_time").alias("arrival"),
            F.max("departure_time").alias("departure"),
            F.max("shape_dist_traveled").alias("distance"),
            F.count_if("is_timed").alias("timed"),
        )
    )
    route_types = lookup_join(
        trips,
        timetables.by_id("routes", "route_id", "route_type"),
        [DOWNLOAD_ID, "route_id"],
    )
    route_types = route_types.select(*trip_key, "route_type")
    trip_stops = (
        lookup_join(trip_stops, route_types, trip_key, "left")
        if is_skewed
        else trip_stops.join(route_types, trip_key, "left")
    )

    departure_event = F.when(
        F.isnotnull("departure") & F.isnotnull("stop.position"),
        F.struct("departure", "stop.position"),
    )
    running_aggs = {
        "latest": running_max(F.col("departure")),
        "farthest": running_max(F.col("distance")),
        "before": running_last(departure_event),
    }
    max_speed = F.create_map(
        *(F.lit(item) for pair in MAX_SPEED_BY_ROUTE_TYPE.items() for item in pair)
    )[F.col("route_type")]
    # Times are usually rounded to the minute, so allow one extra minute of travel time.
    travel_hours = (F.col("arrival") - F.col("before.departure") + MINUTE) / HOUR
    exceeds_max_distance = (
        distance_m(F.col("before.position"), F.col("stop.position")) / 1000
        > max_speed * travel_hours
    )
    too_fast = (F.col("arrival") >= F.col("before.departure")) & exceeds_max_distance
    return (
        with_running_aggregates(
            trip_stops, trip_key, ["stop_sequence"], running_aggs, is_skewed
        )
        .withColumns(
            {"too_fast": too_fast, "location_type": F.col("stop.location_type")}
        )
        .drop("stop", "before", "route_type")
    )


def _check_stop_time_sequence(trip_stops: DataFrame) -> DataFrame:
    return check(
        trip_stops,
        "stop_times",
        error("repeated_key", "copies > 1"),
        error("times_run_backwards", "arrival < latest"),
        error("distance_does_not_grow", "distance <= farthest"),
        error(
            "call_at_no_platform",
            f"location_type IN ({STATION}, {ENTRANCE}, {NODE}, {BOARDING_AREA})",
        ),
        warning("implausible_speed", "too_fast"),
        example="trip_id",
        weight="copies",
    )


def _check_overlaps(
    periods: DataFrame, subject: str, keys: list[str], example_column: str
) -> DataFrame:
    """Report periods (`begins` to `ends`) that overlap an earlier period with the same keys."""
    periods = (
        periods.select(
            DOWNLOAD_ID, *keys, "begins", "ends", F.col(example_column).alias("name")
        )
        .dropna()
        .distinct()
    )
    with_max_end = with_running_aggregates(
        periods,
        [DOWNLOAD_ID, *keys],
        ["begins", "ends", "name"],
        {"busy_until": running_max(F.col("ends"))},
    )
    return check(
        with_max_end,
        subject,
        error("periods_overlap", "begins < busy_until"),
        example="name",
    )


def check_trips(timetables: Timetables) -> DataFrame:
    """Report invalid stop sequences, implausible speeds, missing stops or times, and overlaps per block and service."""
    trips = materialize(
        timetables.by_id("trips", "trip_id", "route_id", "service_id", "block_id")
    )
    trip_stops = materialize(_sequence_stop_times(timetables, trips))
    trip_summaries = trip_stops.groupBy(DOWNLOAD_ID, "trip_id").agg(
        F.sum("copies").alias("calls"),
        F.least(
            F.min_by("timed", "stop_sequence"), F.max_by("timed", "stop_sequence")
        ).alias("timed_ends"),
        F.min("departure").alias("begins"),
        F.max("arrival").alias("ends"),
    )
    trips = trips.join(trip_summaries, [DOWNLOAD_ID, "trip_id"], "left")
    return union_findings(
        _check_stop_time_sequence(trip_stops),
        check(
            trips,
            "trips",
            error("trip_with_too_few_calls", "coalesce(calls, 0) < 2"),
            error("trip_end_without_time", "timed_ends = 0"),
            example="trip_id",
        ),
        _check_overlaps(trips, "trips.block_id", ["block_id", "service_id"], "trip_id"),
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"begins": F.col("typed.start_time"), "ends": F.col("typed.end_time")}
    )


def check_frequencies(timetables: Timetables) -> DataFrame:
    """Report trips with overlapping headway periods."""
    return _check_overlaps(
        _with_period(timetables.table("frequencies")),
        "frequencies",
        ["trip_id"],
        "trip_id",
    )


def check_timeframes(timetables: Timetables) -> DataFrame:
    """Report fare timeframes that overlap within the same group and service."""
    keys = ["timeframe_group_id", "service_id"]
    return _check_overlaps(
        _with_period(timetables.table("timeframes")),
        "timeframes",
        keys,
        "timeframe_group_id",
    )


def check_shapes(timetables: Timetables) -> DataFrame:
    """Report shapes with only one point or a decreasing `shape_dist_traveled`."""
    shape_key = [DOWNLOAD_ID, "shape_id"]
    points = timetables.table("shapes").dropna(subset="shape_id")
    distance = F.max("typed.shape_dist_traveled").alias("distance")
    point_distances = (
        points.groupBy(*shape_key, "typed.shape_pt_sequence").agg(distance).dropna()
    )
    with_max_distance = with_running_aggregates(
        point_distances,
        shape_key,
        ["shape_pt_sequence"],
        {"farthest": running_max(F.col("distance"))},
    )
    point_counts = points.groupBy(*shape_key).agg(F.count("*").alias("points"))
    return union_findings(
        check(
            with_max_distance,
            "shapes",
            error("distance_does_not_grow", "distance < farthest"),
            example="shape_id",
        ),
        check(
            point_counts,
            "shapes",
            warning("shape_with_one_point", "points = 1"),
            example="shape_id",
        ),
    )
