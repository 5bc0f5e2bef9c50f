"""Timetable index for looking up rides from or to a station within a time window.

The search is bidirectional. The backward direction uses negated times, days and sequence numbers, so both
directions share the same expansion step. Stop calls are never exploded by service day.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import DAY, HOUR, MINUTE, service_day_start, slot
from railtempo.operators.joins import lookup_join
from railtempo.operators.kept import kept_by_key
from railtempo.storage.scratch import materialize

FORWARD, BACKWARD = 1, -1

_LONGEST_SERVICE_DAY = 100 * HOUR
_CALLS_PER_SLOT = 16

# SQL for the number of equal-width time slots in a station's day, based on its call count (`traffic`).
_SLOTS = f"least(ceil(traffic / {_CALLS_PER_SLOT}), {DAY // MINUTE})"


def _day_bit(day: str) -> str:
    """Return SQL for a day's bit in the service-day bitmask. Days nine weeks apart map to the same bit."""
    return f"shiftleft(1L, int(pmod({day}, 63)))"


@dataclass(frozen=True)
class RideIndex:
    """Lookup tables: `stations` with surrogate keys, `boardings` by station and slot, `days` and `calls` by train."""

    stations: DataFrame
    boardings: DataFrame
    days: DataFrame
    calls: DataFrame

    def from_labels(self, labels: DataFrame, transfer_s: int) -> DataFrame:
        """Expand each search label by one ride within its `at` to `until` window and return the new labels."""
        first_slot = f"pmod(at, {DAY}) * {_SLOTS} DIV {DAY}"
        last_slot = f"least((pmod(at, {DAY}) + until - at) * {_SLOTS} DIV {DAY}, {first_slot} + {_SLOTS} - 1)"
        matches_day_mask = f"(day_bits & {_day_bit('side * first_day')}) != 0"
        candidate_boardings = (
            labels.withColumn(
                "slot", F.expr(f"explode(sequence({first_slot}, {last_slot}))")
            )
            .withColumn("slot", F.expr(f"slot % {_SLOTS}"))
            .join(self.boardings, ["station", "side", "slot"])
            .drop("station", "traffic")
            .selectExpr(
                "*",
                f"ceil((at - leaves) / {DAY}) first_day",
                f"floor((until - leaves) / {DAY}) last_day",
            )
            .filter(
                f"first_day < last_day OR (first_day = last_day AND {matches_day_mask})"
            )
        )
        # Keep only a train's next run, except on a journey's final ride, where each run gives a different arrival.
        days_in_window = "sort_array(filter(transform(days, day -> side * day), day -> day BETWEEN first_day AND last_day))"
        candidate_days = f"slice({days_in_window}, 1, if(side = {BACKWARD} AND rides = 0, size(days), 1))"
        single_day = (
            "if(array_contains(days, side * first_day), array(first_day), NULL)"
        )
        return (
            candidate_boardings.join(self.days, "train")
            .withColumn(
                "day",
                F.expr(
                    f"explode(if(first_day = last_day, {single_day}, {candidate_days}))"
                ),
            )
            .join(self.calls, "train")
            .withColumn(
                "reaches", F.expr(f"if(side = {FORWARD}, arrival_s, -departure_s)")
            )
            .filter(
                f"side * stop_sequence > boarded_at AND reaches >= leaves AND day * {DAY} + reaches <= until"
            )
            .selectExpr(
                "search",
                "side",
                "station",
                "traffic",
                f"day * {DAY} + reaches + {transfer_s} AS at",
                f"if(side = {BACKWARD}, coalesce(arrival, -(day * {DAY} + leaves)), NULL) AS arrival",
                "rides + 1 AS rides",
                "true AS open",
            )
        )


def _build_trains(runs: DataFrame, earliest: int, latest: int) -> DataFrame:
    """Assign a `train` ID to each trip and service-day start `offset` from UTC midnight, and collect its UTC `days`.

    A trip that runs on both sides of a daylight saving time change has two offsets, and therefore two IDs.
    """
    return (
        runs.withColumn("start", slot(service_day_start("service_date"), 1))
        .filter(F.col("start").between(earliest - _LONGEST_SERVICE_DAY, latest))
        .selectExpr(
            "trip_id", f"pmod(start, {DAY}) AS offset", f"floor(start / {DAY}) AS day"
        )
        .groupBy("trip_id", "offset")
        .agg(
            F.collect_set("day").alias("days"),
            F.expr(f"bit_or({_day_bit('day')}) AS day_bits"),
        )
        .withColumn("train", F.monotonically_increasing_id())
    )


@contextmanager
def planned_rides(
    calls: DataFrame, runs: DataFrame, earliest: int, latest: int
) -> Iterator[RideIndex]:
    """Yield an index of the rides between two Unix times, from `passenger_calls` with `station_id` and trip `runs`."""
    trains = materialize(_build_trains(runs, earliest, latest))
    utc_times = {
        name: F.col(name) + F.col("offset") for name in ("departure_s", "arrival_s")
    }
    calls = lookup_join(calls, trains, "trip_id").withColumns(utc_times)
    calls = materialize(
        calls.select("train", "day_bits", "stop_sequence", "station_id", *utc_times)
    )
    stations = calls.groupBy("station_id").agg(F.count("*").alias("traffic"))
    stations = materialize(
        stations.withColumn("station", F.monotonically_increasing_id())
    )
    calls = materialize(lookup_join(calls, stations, "station_id").drop("station_id"))
    boardings = (
        calls.selectExpr(
            "*",
            f"stack(2, {FORWARD}, departure_s, {BACKWARD}, -arrival_s) AS (side, leaves)",
        )
        .filter("leaves IS NOT NULL")
        .withColumn("slot", F.expr(f"pmod(leaves, {DAY}) * {_SLOTS} DIV {DAY}"))
        .selectExpr(
            "station",
            "side",
            "slot",
            "train",
            "day_bits",
            "leaves",
            "side * bigint(stop_sequence) boarded_at",
        )
    )
    calls = calls.drop("day_bits").withColumn(
        "stop_sequence", F.col("stop_sequence").cast("bigint")
    )
    with (
        kept_by_key(boardings, "station", "side", "slot") as boardings_by_station,
        kept_by_key(trains.select("train", "days"), "train") as days_by_train,
        kept_by_key(calls, "train") as calls_by_train,
    ):
        yield RideIndex(stations, boardings_by_station, days_by_train, calls_by_train)
