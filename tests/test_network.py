"""Test graph algorithms against in-memory reference implementations."""

import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from railtempo.operators.betweenness import required_source_count
from railtempo.plans.network.reach import earliest_arrival_from_hub
from railtempo.plans.network.structure import (
    approx_station_betweenness,
    station_pagerank,
)
from tests.support import by_hand
from tests.support.build import write_tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.graphs import exact_betweenness
from tests.support.plain import group_by, read_table_rows


def calls_by_trip(data_dir):
    rows = read_table_rows(data_dir, "stop_times")
    valid_rows = (
        row
        for row in rows
        if None not in (row["trip_id"], row["stop_sequence"], row["stop_id"])
    )
    return group_by(valid_rows, lambda row: row["trip_id"])


def build_station_graph(data_dir):
    """Return the sorted stations and the trip count for each directed edge."""
    parents = group_by(
        (s for s in read_table_rows(data_dir, "stops") if s["parent_station"]),
        lambda stop: stop["stop_id"],
    )
    stations, weights = set(), Counter()
    for calls in calls_by_trip(data_dir).values():
        stops = [
            stop
            for _, stop in sorted(
                {(call["stop_sequence"], call["stop_id"]) for call in calls}
            )
        ]
        path = [
            min((row["parent_station"] for row in parents.get(stop, [])), default=stop)
            for stop in stops
        ]
        stations.update(path)
        weights.update(
            {(source, target) for source, target in pairwise(path) if source != target}
        )
    return sorted(stations), weights


def test_pagerank_matches_fixed_point_within_tolerance(spark, data_dir):
    stations, weights = build_station_graph(data_dir)
    num_stations = len(stations)
    transitions = np.array(
        [[weights[source, target] for target in stations] for source in stations],
        dtype=float,
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    fixed_point = np.linalg.solve(
        np.eye(num_stations) - 0.85 * transitions.T,
        np.full(num_stations, 0.15 / num_stations),
    )
    scores = dict(collect_rows(station_pagerank(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(stations, fixed_point)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_betweenness_is_exact_for_small_network(spark, data_dir):
    stations, weights = build_station_graph(data_dir)
    neighbours = {station: set() for station in stations}
    for source, target in weights:
        neighbours[source].add(target)
        neighbours[target].add(source)
    expected = [
        (station, len(neighbours[station]), value)
        for station, value in exact_betweenness(neighbours).items()
    ]
    assert_rows_equal(approx_station_betweenness(spark, data_dir), expected)


def test_sampled_betweenness_is_within_error_bounds_for_large_network(spark, tmp_path):
    # Two star graphs with 600 leaves each, joined at their centres, plus many isolated station pairs.
    schedules = {f"ray {n}": f"centre{n % 2}, end{n}" for n in range(1200)} | {
        "link": "centre0, centre1"
    }
    schedules |= {f"pair {n}": f"a{n}, b{n}" for n in range(2399)}
    estimates = collect_rows(
        approx_station_betweenness(
            spark, write_tables(tmp_path, stop_times=by_hand.calls(**schedules))
        )
    )
    assert required_source_count(len(estimates)) < len(estimates) == 6000
    centre_betweenness = (600 * 599 / 2 + 600 * 601) / (5999 * 5998 / 2)
    for station, _, estimate in estimates:
        assert estimate == (
            pytest.approx(centre_betweenness, rel=0.1)
            if station.startswith("centre")
            else 0
        )


def parse_call_seconds(call, time_col, restriction_col):
    parts = re.fullmatch(
        r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", call[time_col] or ""
    )
    return (
        int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3])
        if parts and call[restriction_col] != 1
        else None
    )


def find_busiest_day(data_dir):
    """Return the service date with the most trips and the IDs of those trips."""
    exceptions = defaultdict(set)
    for row in read_table_rows(data_dir, "calendar_dates"):
        exceptions[row["service_id"], row["date"]].add(row["exception_type"])
    trips_by_service = group_by(
        read_table_rows(data_dir, "trips"), lambda trip: trip["service_id"]
    )
    trip_ids_by_day = defaultdict(set)
    for (service, day), exception_types in exceptions.items():
        if service and day and 1 in exception_types and 2 not in exception_types:
            trip_ids_by_day[day].update(
                trip["trip_id"]
                for trip in trips_by_service.get(service, [])
                if trip["trip_id"]
            )
    return min(trip_ids_by_day.items(), key=lambda item: (-len(item[1]), item[0]))


def test_earliest_arrivals_match_dijkstra(spark, data_dir):
    trips = calls_by_trip(data_dir)
    trip_counts = Counter(
        stop for calls in trips.values() for stop in {call["stop_id"] for call in calls}
    )
    day, active_trip_ids = find_busiest_day(data_dir)
    legs = defaultdict(list)
    for calls in (trips[trip] for trip in active_trip_ids & trips.keys()):
        for start, end in product(calls, calls):
            departure = parse_call_seconds(start, "departure_time", "pickup_type")
            arrival = parse_call_seconds(end, "arrival_time", "drop_off_type")
            if (
                start["stop_sequence"] < end["stop_sequence"]
                and None not in (departure, arrival)
                and departure <= arrival
            ):
                legs[start["stop_id"]].append((departure, arrival, end["stop_id"]))
    footpaths = defaultdict(list)
    transfers = group_by(
        read_table_rows(data_dir, "transfers"),
        lambda row: (row["from_stop_id"], row["to_stop_id"]),
    )
    for (start, end), rows in transfers.items():
        if start and end and all(row["transfer_type"] != 3 for row in rows):
            footpaths[start] += [
                (max(row["min_transfer_time"] or 0, 0), end) for row in rows
            ]

    earliest = {}
    queue = [(6 * 3600, min(trip_counts, key=lambda stop: (-trip_counts[stop], stop)))]
    while queue:
        time, stop = heapq.heappop(queue)
        if stop not in earliest:
            earliest[stop] = time
            next_arrivals = [
                (arrival, end)
                for departure, arrival, end in legs[stop]
                if departure >= time
            ]
            for candidate in next_arrivals + [
                (time + transfer_time, end) for transfer_time, end in footpaths[stop]
            ]:
                heapq.heappush(queue, candidate)
    assert len(earliest) > 5
    assert_rows_equal(
        earliest_arrival_from_hub(spark, data_dir),
        [(stop, day, time) for stop, time in earliest.items()],
    )
