"""Validation of real-time updates against the timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.aggregates import set_fingerprint
from railtempo.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    seconds_interval,
    service_day_start,
    interval_to_seconds,
)
from railtempo.operators.asof import asof_join
from railtempo.operators.joins import lookup_join, salted_join
from railtempo.plans.observed import RUN_KEY, filter_arrivals, is_plausible
from railtempo.plans.planned import arrival_calls, planned_arrivals
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize

MATCH_WITHIN_SECONDS = 12 * HOUR
TOLERATED_SECONDS = MINUTE
MIN_SHARED_ARRIVALS = 2

_CALL_KEY = ("trip_id", "stop_id")
_ARRIVAL_KEY = ("stop_id", "planned_arrival")

# Timetable times go up to 99:59:59, and a service day starts on the previous UTC day.
_SERVICE_DAY_OFFSETS = range(-4, 2)


def _suspect_arrivals(trip_updates: DataFrame, calls: DataFrame) -> DataFrame:
    """Return distinct arrivals at planned calls, excluding the vast majority that need no calendar lookup.

    If a trip has one planned time at a stop and the arrival minus its delay matches it, there can be no mismatch:
    either the trip runs that day and the delay is correct, or it doesn't and no other planned arrival is close enough.
    """
    time_bounds = calls.groupBy(*_CALL_KEY).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    is_unambiguous = (F.col("first") == F.col("last")) & is_plausible()
    day_start = F.col("arrival_time") - seconds_interval(
        F.when(is_unambiguous, F.col("arrival_delay") + F.col("first"))
    )
    error = F.abs(
        day_start
        - service_day_start((day_start + seconds_interval(12 * HOUR)).cast("date"))
    )
    return (
        lookup_join(filter_arrivals(trip_updates), time_bounds, _CALL_KEY)
        .filter(F.coalesce(error > seconds_interval(TOLERATED_SECONDS), F.lit(True)))
        .select(*_CALL_KEY, "arrival_time", "arrival_delay")
        .distinct()
    )


def find_delay_mismatches(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Find arrivals whose reported delay differs from the delay computed from the nearest planned arrival."""
    calls = materialize(arrival_calls(stop_times).distinct())
    reported = materialize(_suspect_arrivals(trip_updates, calls))
    suspect_calls = lookup_join(
        calls, reported.select(*_CALL_KEY).distinct(), _CALL_KEY, "left_semi"
    )
    planned = planned_arrivals(suspect_calls, trips, calendar_dates)
    matched = asof_join(
        reported.withColumn("at", epoch_micros("arrival_time")),
        planned.withColumn("at", epoch_micros("planned_arrival")),
        _CALL_KEY,
        "at",
        nearest=True,
    )
    return (
        matched.filter(
            F.abs(F.col("at") - F.col("match.at"))
            <= MATCH_WITHIN_SECONDS * MICROS_PER_SECOND
        )
        .select(*reported.columns, "match.planned_arrival")
        .withColumn(
            "timetable_delay",
            interval_to_seconds(F.col("arrival_time") - F.col("planned_arrival")),
        )
        .filter(
            F.abs(F.col("timetable_delay") - F.col("arrival_delay")) > TOLERATED_SECONDS
        )
    )


def _candidate_calls(stop_times: DataFrame, arrival_keys: DataFrame) -> DataFrame:
    """Return calls that could match an arrival key on some service date. Only these need a calendar lookup."""
    service_date = F.date_add(F.col("planned_arrival").cast("date"), F.col("offset"))
    arrival_s = interval_to_seconds(
        F.col("planned_arrival") - service_day_start(service_date)
    ).alias("second")
    times = arrival_keys.withColumn(
        "offset", F.explode(F.lit(list(_SERVICE_DAY_OFFSETS)))
    ).select("stop_id", arrival_s)
    return lookup_join(
        arrival_calls(stop_times), times.distinct(), times.columns, "left_semi"
    ).distinct()


def _deduplicate_planned_trips(planned: DataFrame) -> DataFrame:
    """Deduplicate planned trips with identical arrival keys, keeping the smallest ID, which would win any tie."""
    digests = planned.groupBy("planned_id").agg(
        set_fingerprint(*_ARRIVAL_KEY).alias("digest")
    )
    canonical_ids = digests.groupBy("digest").agg(
        F.min("planned_id").alias("planned_id")
    )
    return lookup_join(planned, canonical_ids, "planned_id", "left_semi")


def _count_shared_arrivals(run_arrivals: DataFrame, planned: DataFrame) -> DataFrame:
    """Count the arrival keys that each run shares with each candidate planned trip.

    A match needs two shared keys, so each run's most frequent key is excluded from candidate generation and only
    checked afterwards. This avoids pairing a run with every trip that arrives at a busy hub at the same time.
    If runs share a second hot key, the join is salted to spread its pairs across tasks.
    """
    key_counts = planned.groupBy(*_ARRIVAL_KEY).agg(F.count("*").alias("crowd"))
    run_arrivals = lookup_join(run_arrivals, key_counts, _ARRIVAL_KEY)
    hottest_keys = run_arrivals.groupBy(*RUN_KEY).agg(
        F.max(F.struct("crowd", *_ARRIVAL_KEY)).alias("spared")
    )
    other_keys = lookup_join(run_arrivals, hottest_keys, RUN_KEY).filter(
        F.struct("crowd", *_ARRIVAL_KEY) != F.col("spared")
    )
    other_keys = materialize(other_keys.withColumn("run", F.xxhash64(*RUN_KEY)))
    candidates = (
        salted_join(other_keys, planned, _ARRIVAL_KEY, "run")
        .groupBy(
            *RUN_KEY,
            "planned_id",
            *(F.col("spared")[name].alias(f"spared_{name}") for name in _ARRIVAL_KEY),
        )
        .count()
        .withColumnsRenamed({f"spared_{name}": name for name in _ARRIVAL_KEY})
    )
    checked = lookup_join(
        candidates,
        planned.withColumn("also", F.lit(1)),
        ["planned_id", *_ARRIVAL_KEY],
        "left",
    )
    return checked.select(
        *RUN_KEY,
        "planned_id",
        (F.col("count") + F.coalesce("also", F.lit(0))).alias("shared"),
    )


def match_unknown_trips(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    trips: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Match each run of an unknown trip to the planned trip that shares the most arrival keys (`shared_marks`).

    An arrival key is a stop and a planned arrival time, derived from an update as its arrival time minus its delay.
    """
    unmatched_updates = lookup_join(
        trip_updates, trips.select("trip_id").distinct(), "trip_id", "left_anti"
    )
    planned_arrival = (F.col("arrival_time") - seconds_interval("arrival_delay")).alias(
        "planned_arrival"
    )
    run_arrivals = materialize(
        unmatched_updates.select(*RUN_KEY, "stop_id", planned_arrival).distinct()
    )
    arrival_keys = run_arrivals.select(*_ARRIVAL_KEY).distinct()
    calls = materialize(_candidate_calls(stop_times, arrival_keys))
    planned = planned_arrivals(calls, trips, calendar_dates).withColumnRenamed(
        "trip_id", "planned_id"
    )
    planned = materialize(
        lookup_join(planned, arrival_keys, _ARRIVAL_KEY, "left_semi").distinct()
    )

    best_matches = (
        _count_shared_arrivals(
            run_arrivals, materialize(_deduplicate_planned_trips(planned))
        )
        .filter(F.col("shared") >= MIN_SHARED_ARRIVALS)
        .groupBy(*RUN_KEY)
        .agg(
            F.min_by("planned_id", F.struct(-F.col("shared"), "planned_id")).alias(
                "matched_trip_id"
            ),
            F.max("shared").alias("shared_marks"),
        )
    )
    return (
        run_arrivals.groupBy(*RUN_KEY)
        .agg(F.count("planned_arrival").alias("marks"))
        .join(best_matches, list(RUN_KEY), "left")
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "trip_updates", "stop_times", "trips", "calendar_dates"
    )


def reported_vs_timetable_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates whose delay differs from the timetable-derived delay by more than a minute."""
    return find_delay_mismatches(*_read_inputs(spark, data_dir))


def unknown_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planned trips that match the feed's unknown trip IDs, whose updates are dropped from the fact table."""
    return match_unknown_trips(*_read_inputs(spark, data_dir))
