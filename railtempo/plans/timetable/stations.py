"""Station pairs that are connected by a direct train or are within walking distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.geo import cartesian_m, distance_m, position
from railtempo.operators.joins import lookup_join, salted_join
from railtempo.plans.patterns import build_timed_patterns
from railtempo.plans.planned import (
    STATION,
    attribute_by_key,
    passenger_calls,
    with_station,
)
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize

WALKING_METRES = 1000

_CALLS_PER_LIST = 32


def direct_connections(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each directly connected station pair with its trip count and shortest travel time.

    Pairs are computed once per timed pattern. A pattern's calls at each station are bucketed into arrays of bounded
    length, so the self-join scales with stations rather than calls. The join is salted to handle skew from long trips.
    """
    patterns = build_timed_patterns(with_station(passenger_calls(stop_times), stops))

    def bucket_calls(side: str, time_column: str) -> DataFrame:
        calls = patterns.calls.dropna(subset=time_column)
        bucket_counts = calls.groupBy("pattern", "station_id").agg(
            F.ceil(F.count("*") / _CALLS_PER_LIST).alias("lists")
        )
        buckets = lookup_join(calls, bucket_counts, ["pattern", "station_id"]).groupBy(
            "pattern",
            "station_id",
            F.pmod(F.xxhash64("stop_sequence", time_column), "lists"),
        )
        buckets = buckets.agg(
            F.collect_list(F.struct("stop_sequence", time_column)).alias(
                f"{side}_calls"
            )
        )
        return materialize(
            buckets.select(
                "pattern", F.col("station_id").alias(f"{side}_station"), f"{side}_calls"
            )
        )

    def get_min_duration(start: Column) -> Column:
        def get_duration(end: Column) -> Column:
            is_ride = (start["stop_sequence"] < end["stop_sequence"]) & (
                start["departure_s"] <= end["arrival_s"]
            )
            return F.when(is_ride, end["arrival_s"] - start["departure_s"])

        return F.array_min(F.transform("to_calls", get_duration))

    rides = (
        salted_join(
            bucket_calls("from", "departure_s"),
            bucket_calls("to", "arrival_s"),
            ["pattern"],
            "from_calls",
        )
        .filter(F.col("from_station") != F.col("to_station"))
        .groupBy("pattern", "from_station", "to_station")
        .agg(
            F.min(F.array_min(F.transform("from_calls", get_min_duration))).alias(
                "duration"
            )
        )
        .dropna()
    )
    return (
        lookup_join(rides, patterns.trips.groupBy("pattern").count(), "pattern")
        .groupBy("from_station", "to_station")
        .agg(F.sum("count").alias("trip_count"), F.min("duration").alias("fastest_s"))
    )


def _find_nearby_pairs(positions: DataFrame, max_distance_m: float) -> DataFrame:
    """Find station pairs within `max_distance_m`, using a spatial join on a 3D grid with cells twice that wide.

    One side is keyed by its own cell and the other is exploded to the cells within its search radius (at most
    eight), so only neighbouring stations are compared.
    """
    radius = max_distance_m * 1.001
    coordinates = cartesian_m(F.col("place"))
    station_cells = positions.withColumns(
        {axis: F.floor(value / (2 * radius)) for axis, value in coordinates.items()}
    )
    candidate_cells = positions
    for axis, value in coordinates.items():
        cell_range = F.sequence(
            F.floor((value - radius) / (2 * radius)),
            F.floor((value + radius) / (2 * radius)),
        )
        candidate_cells = candidate_cells.withColumn(axis, F.explode(cell_range))

    def rename_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"stop_id": f"station_{suffix}", "place": f"place_{suffix}"}
        )

    return (
        salted_join(
            rename_with_suffix(station_cells, "a"),
            rename_with_suffix(candidate_cells, "b"),
            list(coordinates),
            "station_a",
        )
        .filter(F.col("station_a") < F.col("station_b"))
        .select(
            "station_a",
            "station_b",
            distance_m(F.col("place_a"), F.col("place_b")).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= max_distance_m)
    )


def walkable_pairs(
    stops: DataFrame, transfers: DataFrame, max_distance_m: float = WALKING_METRES
) -> DataFrame:
    """Return station pairs within walking distance, flagging those listed in `transfers`."""
    stations = stops.filter(F.col("location_type") == STATION).withColumn(
        "place", position("stop_lat", "stop_lon")
    )
    valid_transfers = transfers.dropna(subset=["from_stop_id", "to_stop_id"])
    valid_transfers = with_station(
        with_station(valid_transfers, stops, "from_stop_id", "one"),
        stops,
        "to_stop_id",
        "other",
    )
    transfer_pairs = valid_transfers.select(
        F.least("one", "other").alias("station_a"),
        F.greatest("one", "other").alias("station_b"),
        F.lit(True).alias("has_transfer"),
    ).distinct()
    nearby_pairs = _find_nearby_pairs(
        attribute_by_key(stations, "stop_id", "place"), max_distance_m
    )
    return nearby_pairs.join(transfer_pairs, ["station_a", "station_b"], "left").fillna(
        False
    )


def direct_station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table of direct journeys."""
    return direct_connections(*read_tables(spark, data_dir, "stop_times", "stops"))


def nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations within a kilometre of each other."""
    return walkable_pairs(*read_tables(spark, data_dir, "stops", "transfers"))
