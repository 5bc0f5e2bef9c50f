"""Batch earliest-arrival routing, using a bidirectional search for each demand.

Times are Unix seconds, so journeys can span service days without special handling. A forward label stores in `at` the
earliest boarding time at a station after a number of `rides`. A backward label stores the negated latest time to reach
a station and still make an `arrival` at the destination in that many rides. A label is `open` until it is expanded.

Any journey that improves on the current `best` must connect an open forward label to a later open backward label. Only
rides in that time window are considered, and a search ends when either side has no open labels. Labels with few rides
to scan are expanded first: if both endpoints connect to a hub, the sides meet there without enumerating its trains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.functions.clock import DAY, MINUTE, timetable_seconds
from railtempo.operators.joins import lookup_join
from railtempo.operators.tasks import estimate_task_count
from railtempo.plans.journeys.rides import BACKWARD, FORWARD, RideIndex, planned_rides
from railtempo.plans.planned import (
    passenger_calls,
    filter_complete_stop_times,
    with_station,
)
from railtempo.storage.scratch import keeping_only_result, materialize_with_metric

CHANGE_SECONDS = 5 * MINUTE
HORIZON_SECONDS = DAY

_DEMAND_KEY = ["from_station", "to_station", "start"]
_LABEL_COLUMNS = [
    "search",
    "side",
    "station",
    "traffic",
    "at",
    "arrival",
    "rides",
    "open",
    "best",
]
_INFINITE_TIME = 2**48

# These only affect the order in which labels are expanded. A cost is the estimated number of calls to scan.
_SMALL_COST = 64
_FIRST_ALLOWANCE = 512
_MAX_COSTED_DAYS = 8

_SEARCH_WINDOW = "OVER (PARTITION BY search)"


def timed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Return complete stop times where both times are valid, parsed to seconds as `arrives` and `departs`."""
    time_columns = {
        "arrives": timetable_seconds("arrival_time"),
        "departs": timetable_seconds("departure_time"),
    }
    return (
        filter_complete_stop_times(stop_times)
        .withColumns(time_columns)
        .dropna(subset=list(time_columns))
    )


def _side_aggregate_sql(
    side: str, agg_func: str, value: str, window: str = _SEARCH_WINDOW
) -> str:
    """Build SQL that aggregates the labels of one side, written so that all windows in a pass share one sort."""
    forward, backward = (
        f"{agg_func}(if(side = {direction}, {value}, NULL)) {window}"
        for direction in (FORWARD, BACKWARD)
    )
    return f"if({side} = {FORWARD}, {forward}, {backward})"


def _drop_dominated_labels(labels: DataFrame, change_s: int) -> DataFrame:
    """Drop labels dominated by another at the same station, and update the `best` journey where the sides meet."""
    partition = "PARTITION BY search, station"
    preceding = f"OVER ({partition} ORDER BY arrival, rides, at, open ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    journey = f"struct(coalesce(arrival, way.at - {change_s}) AS arrival, way.rides + rides AS rides)"
    best_journey = f"array_min(transform(filter(ways, way -> way.at - {change_s} <= -at), way -> {journey}))"
    return (
        labels.withColumn(
            "to_beat", F.expr(_side_aggregate_sql("side", "min", "at", preceding))
        )
        .filter("to_beat IS NULL OR at < to_beat")
        .withColumn(
            "ways",
            F.expr(
                f"collect_list(if(side = {FORWARD}, struct(at, rides), NULL)) OVER ({partition})"
            ),
        )
        .withColumn(
            "best", F.expr(f"least(best, if(side = {BACKWARD}, {best_journey}, NULL))")
        )
        .withColumns(
            {
                "best": F.expr(f"min(best) {_SEARCH_WINDOW}"),
                "fewest_rides": F.expr(
                    f"min(if(open AND side = {FORWARD}, rides, NULL)) {_SEARCH_WINDOW}"
                ),
            }
        )
    )


def _prune_labels(labels: DataFrame, change_s: int) -> DataFrame:
    """Close or drop labels that can't improve on `best`, and add the time bound `until`. Both endpoints are kept."""
    arrival_bound = "best.arrival - int(fewest_rides + 1 + rides >= best.rides)"
    return (
        labels.filter(
            "arrival IS NULL OR best IS NULL OR struct(arrival, rides) < best"
        )
        .withColumns(
            {
                "at": F.expr(
                    f"if(side = {BACKWARD} AND rides = 0, greatest(at, -({arrival_bound})), at)"
                ),
                "open": F.expr(f"open AND (arrival <= {arrival_bound}) IS NOT FALSE"),
            }
        )
        .withColumn(
            "until", -F.expr(_side_aggregate_sql("-side", "min", "if(open, at, NULL)"))
        )
        .filter(f"rides = 0 OR at - {change_s} <= until")
        .withColumn("open", F.expr("open AND (at <= until) IS TRUE"))
    )


def _mark_labels_to_expand(labels: DataFrame, budget: float) -> DataFrame:
    """Flag the open labels to expand `next`, limiting each side to the budget or the cheaper side's total cost."""
    cost_limit = f"greatest({_SMALL_COST}, least({budget}D, own_cost, other_cost))"
    return (
        labels.withColumn(
            "cost",
            F.expr(
                f"if(open, traffic * least((until - at) / {DAY}, {_MAX_COSTED_DAYS}), NULL)"
            ),
        )
        .withColumns(
            {
                "own_cost": F.expr(_side_aggregate_sql("side", "sum", "cost")),
                "other_cost": F.expr(_side_aggregate_sql("-side", "sum", "cost")),
                "waiting": F.expr(_side_aggregate_sql("side", "count", "cost")),
                "least_cost": F.expr(f"min(cost) {_SEARCH_WINDOW}"),
            }
        )
        .withColumn(
            "next",
            F.expr(
                f"open AND (cost = least_cost OR least(own_cost, cost * waiting) <= {cost_limit})"
            ),
        )
        .select(
            *_LABEL_COLUMNS, "until", "next", F.expr("if(next, ceil(cost), 0) AS cost")
        )
    )


def _best_journeys(
    searches: DataFrame, ride_index: RideIndex, change_s: int
) -> DataFrame:
    """Return the best `arrival` and `rides` for each `search` between distinct stations that meets its `deadline`."""
    stack_sql = f"stack(2, {FORWARD}, from_station, bigint(start), {BACKWARD}, to_station, -deadline)"
    endpoints = searches.selectExpr("search", f"{stack_sql} AS (side, station_id, at)")
    candidates = lookup_join(endpoints, ride_index.stations, "station_id").selectExpr(
        "*",
        "bigint(NULL) arrival",
        "0 rides",
        "true open",
        "CAST(NULL AS struct<arrival bigint, rides int>) best",
    )
    labels, budget = None, float(_FIRST_ALLOWANCE)
    while True:
        labels, (open_count, estimated_rows) = materialize_with_metric(
            _mark_labels_to_expand(
                _prune_labels(_drop_dominated_labels(candidates, change_s), change_s),
                budget,
            ),
            F.struct(F.count_if("open"), F.sum(F.col("cost") + 1)),
            replacing=labels,
        )
        if not open_count:
            return labels.filter(
                f"side = {FORWARD} AND rides = 0 AND best IS NOT NULL"
            ).select("search", "best.*")
        new_labels = ride_index.from_labels(labels.filter("next"), change_s)
        existing_labels = labels.withColumn("open", F.expr("open AND NOT next")).select(
            *_LABEL_COLUMNS
        )
        candidates = existing_labels.unionByName(new_labels, allowMissingColumns=True)
        candidates = candidates.repartition(
            estimate_task_count(searches.sparkSession, estimated_rows), "search"
        )
        budget = min(2 * budget, _INFINITE_TIME)


@keeping_only_result
def earliest_journeys(
    demands: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    runs: DataFrame,
    change_s: int = CHANGE_SECONDS,
    horizon_s: int | None = HORIZON_SECONDS,
    likely_by: str | None = None,
) -> DataFrame:
    """Add the earliest `arrival`, and the fewest `rides` that achieve it, to demands (from_station, to_station, start).

    Both are null if no journey arrives within `horizon_s` of the start (None means no limit). `runs` (trip_id,
    service_date) lists the available trains. A ride connects any two calls of a train in sequence order, provided
    the arrival is not before the departure, so an incorrect time only affects rides to and from that call. Transfers
    are unlimited, must be within a station and take at least `change_s`.

    `likely_by` names a column with a time by which most demands are expected to arrive. It is a performance hint and
    does not affect results: later trains are only searched for demands that have no journey by that time.
    """
    deadline = F.col("start").cast("bigint") + (
        _INFINITE_TIME if horizon_s is None else horizon_s
    )
    deadline_hint = F.min(likely_by or F.lit(None)).cast("bigint").alias("guess")
    searches = (
        demands.dropna(subset=_DEMAND_KEY).groupBy(*_DEMAND_KEY).agg(deadline_hint)
    )
    searches, (min_start, max_deadline) = materialize_with_metric(
        searches.withColumns(
            {"deadline": deadline, "search": F.monotonically_increasing_id()}
        ),
        F.struct(F.min("start"), F.max("deadline")),
    )
    journeys = searches.filter("from_station = to_station").selectExpr(
        "search", "bigint(start) AS arrival", "0 AS rides"
    )
    if min_start is not None:
        calls = with_station(passenger_calls(timed_stop_times(stop_times)), stops)
        with planned_rides(calls, runs, min_start, max_deadline) as ride_index:
            pending = searches.filter("from_station != to_station")
            if likely_by:
                first_pass = _best_journeys(
                    pending.withColumn("deadline", F.least("deadline", "guess")),
                    ride_index,
                    change_s,
                )
                journeys, pending = journeys.union(first_pass), pending.join(
                    first_pass, "search", "left_anti"
                )
            journeys = journeys.union(_best_journeys(pending, ride_index, change_s))
    results = searches.join(journeys, "search").select(*_DEMAND_KEY, "arrival", "rides")
    return lookup_join(demands, results, _DEMAND_KEY, "left").select(
        *demands.columns, "arrival", "rides"
    )
