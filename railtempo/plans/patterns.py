"""Timed patterns: groups of trips that have the same calls and time offsets, and differ only in start time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.aggregates import set_fingerprint
from railtempo.operators.joins import lookup_join
from railtempo.storage.scratch import materialize

_CALL_COLUMNS = ["stop_sequence", "station_id", "departure_s", "arrival_s"]


@dataclass(frozen=True)
class Patterns:
    """The `calls` of each `pattern`, with times relative to its start, and `trips` with their pattern and `start_s`."""

    calls: DataFrame
    trips: DataFrame


def build_timed_patterns(calls: DataFrame) -> Patterns:
    """Group calls (trip_id, stop_sequence, station_id, departure_s, arrival_s) into patterns keyed by min trip ID."""
    timed_calls = (
        calls.select("trip_id", *_CALL_COLUMNS)
        .dropna("all", subset=["departure_s", "arrival_s"])
        .distinct()
    )
    trip_starts = timed_calls.groupBy("trip_id").agg(
        F.min(F.least("departure_s", "arrival_s")).alias("start_s")
    )
    offsets = {
        name: F.col(name) - F.col("start_s") for name in ("departure_s", "arrival_s")
    }
    relative_calls = materialize(
        lookup_join(timed_calls, trip_starts, "trip_id").withColumns(offsets)
    )
    digests = relative_calls.groupBy("trip_id", "start_s").agg(
        set_fingerprint(*_CALL_COLUMNS).alias("digest")
    )
    pattern_ids = digests.groupBy("digest").agg(F.min("trip_id").alias("pattern"))
    trips = materialize(lookup_join(digests, pattern_ids, "digest").drop("digest"))
    canonical_trips = trips.filter("trip_id = pattern").select("trip_id", "pattern")
    return Patterns(
        materialize(
            lookup_join(relative_calls, canonical_trips, "trip_id").select(
                "pattern", *_CALL_COLUMNS
            )
        ),
        trips,
    )
