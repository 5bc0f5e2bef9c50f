"""Check that approximations and models meet their error bounds, and that models train only on earlier days."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railtempo.jobs.update_tables import (
    approx_distinct_trips,
    trip_sketches,
    estimate_trips_per_stop,
    write_trip_sketches,
)
from railtempo.plans.delays.estimates import approx_route_delay_quantiles
from railtempo.plans.forecasts.routes import (
    DAY_BANDS,
    forecast_route_days,
    route_delay_forecast,
    route_profile_clusters,
)
from railtempo.plans.forecasts.runs import (
    final_delay_prediction,
    late_run_risk,
    predict_final_delays,
    predict_late_runs,
)
from railtempo.sources.tables import read_tables
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import group_by, read_table_rows

RUN_KEY = ["run_date", "trip_id"]


def timed_updates(data_dir, plausible_only=True):
    """Return updates that have an arrival time, with the trip's route ID and a holdout flag added."""
    updates = pd.read_parquet(f"{data_dir}/trip_updates.parquet")
    updates["held_out"] = updates.run_date > updates.run_date.max() - timedelta(days=21)
    routes = (
        pd.read_parquet(f"{data_dir}/trips.parquet")
        .dropna(subset="route_id")
        .groupby("trip_id")
        .route_id.min()
    )
    arrivals = updates.dropna(subset="arrival_time").join(routes, on="trip_id")
    return (
        arrivals[arrivals.arrival_delay.abs() <= 21600] if plausible_only else arrivals
    )


def get_latest_per_run(updates):
    return (
        updates.sort_values(["recuperation_date", "arrival_time", "arrival_delay"])
        .groupby(RUN_KEY)
        .tail(1)
    )


def assert_columns_equal(actual, expected, columns):
    assert_rows_equal(
        actual[columns].itertuples(index=False, name=None),
        expected[columns].itertuples(index=False),
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    trips = group_by(read_table_rows(data_dir, "trips"), lambda trip: trip["trip_id"])
    updates = (
        row for row in read_table_rows(data_dir, "trip_updates") if row["arrival_time"]
    )
    pairs = (
        (trip["route_id"], row["arrival_delay"])
        for row in updates
        for trip in trips.get(row["trip_id"], [])
    )
    delays = {
        route: sorted(delay for _, delay in rows)
        for route, rows in group_by(pairs, lambda pair: pair[0]).items()
    }
    result = collect_rows(approx_route_delay_quantiles(spark, data_dir))
    assert {route: count for route, count, *_ in result} == {
        route: len(values) for route, values in delays.items()
    }
    for route, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(delays[route], estimate)
            upper_rank = bisect_right(delays[route], estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= math.ceil((quantile + 0.005) * count)
            assert upper_rank >= math.floor((quantile - 0.005) * count)


def test_small_trip_counts_are_exact(spark, data_dir):
    rows = read_table_rows(data_dir, "trip_updates")
    weekly = group_by(
        rows,
        lambda row: (
            row["stop_id"],
            row["run_date"] - timedelta(days=row["run_date"].weekday()),
        ),
    )
    groups = {**weekly, **group_by(rows, lambda row: (row["stop_id"], None))}
    expected = [
        (*key, len(group), len({row["trip_id"] for row in group}))
        for key, group in groups.items()
    ]
    assert_rows_equal(approx_distinct_trips(spark, data_dir), expected)


def test_large_trip_counts_are_within_tolerance_and_ignore_duplicates(spark, lake):
    days = [date(2026, 10, 5), date(2026, 10, 6), date(2026, 10, 12)]
    updates = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("trip_id"),
        F.lit("hub").alias("stop_id"),
        F.lit(days)[(F.col("id") / 100_000).cast("int")].alias("run_date"),
    )

    def estimate_trip_counts(df):
        write_trip_sketches(lake, df, days)
        return {
            week: trips
            for _, week, _, trips in collect_rows(
                estimate_trips_per_stop(trip_sketches(lake).read())
            )
        }

    estimates = estimate_trip_counts(updates)
    assert estimates == pytest.approx(
        {days[0]: 200_000, days[2]: 100_000, None: 200_000}, rel=0.05
    )
    assert estimate_trip_counts(updates.union(updates).repartition(5)) == estimates


def test_final_delay_prediction_beats_mean_and_first_delay_baselines(spark, large_dir):
    updates = timed_updates(large_dir)
    latest_snapshots = updates[
        updates.recuperation_date
        == updates.groupby(RUN_KEY).recuperation_date.transform("max")
    ]
    first_arrivals = (
        latest_snapshots.sort_values(
            ["arrival_time", "arrival_delay"], ascending=[True, False]
        )
        .groupby(RUN_KEY)
        .head(1)
    )
    runs = (
        get_latest_per_run(latest_snapshots)
        .merge(first_arrivals, on=RUN_KEY, suffixes=("", "_first"))
        .query("arrival_time > arrival_time_first")
    )
    runs = runs.rename(
        columns={"arrival_delay": "final_delay", "arrival_delay_first": "first_delay"}
    )
    result = final_delay_prediction(spark, large_dir).toPandas()
    assert_columns_equal(
        result, runs[runs.held_out], [*RUN_KEY, "first_delay", "final_delay"]
    )

    def rmse(prediction):
        return np.sqrt(((result.final_delay - prediction) ** 2).mean())

    assert rmse(result.predicted_delay) <= 0.85 * rmse(
        runs[~runs.held_out].final_delay.mean()
    )
    assert rmse(result.predicted_delay) < rmse(result.first_delay)


def test_risk_ranks_late_runs_above_on_time_runs(spark, large_dir):
    runs = get_latest_per_run(timed_updates(large_dir)).assign(
        late=lambda df: df.arrival_delay > 300
    )
    result = late_run_risk(spark, large_dir).toPandas()
    assert_columns_equal(result, runs[runs.held_out], [*RUN_KEY, "late"])
    late_count = result.late.sum()
    on_time_count = (~result.late).sum()
    roc_auc = (
        result.probability.rank()[result.late].sum() - late_count * (late_count + 1) / 2
    ) / (late_count * on_time_count)
    assert result.probability.between(0, 1).all()
    assert roc_auc >= 0.65


def test_route_forecast_beats_global_mean_baseline(spark, large_dir):
    by_route_day = timed_updates(large_dir).groupby(
        ["route_id", "run_date", "held_out"], as_index=False
    )
    daily_delays = by_route_day.agg(actual_delay=("arrival_delay", "mean"))
    result = route_delay_forecast(spark, large_dir).toPandas()
    assert_columns_equal(
        result,
        daily_delays[daily_delays.held_out],
        ["route_id", "run_date", "actual_delay"],
    )
    baseline_mae = (
        (result.actual_delay - daily_delays[~daily_delays.held_out].actual_delay.mean())
        .abs()
        .mean()
    )
    assert (
        result.actual_delay - result.forecast_delay
    ).abs().mean() <= 0.92 * baseline_mae


@pytest.mark.parametrize(
    "predict",
    [
        predict_final_delays,
        predict_late_runs,
        lambda updates, trips, _: forecast_route_days(updates, trips),
    ],
    ids=["final_delay", "late_run", "route_day"],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir, predict):
    updates, trips, stop_times = read_tables(
        spark, sample_dir, "trip_updates", "trips", "stop_times"
    )
    snapshot_key = F.struct(*RUN_KEY, "recuperation_date").alias("snapshot")
    plausible_updates = updates.where(F.abs("arrival_delay") <= 20000)
    first_arrivals = plausible_updates.groupBy(snapshot_key).agg(
        F.min("arrival_time").alias("first_arrival")
    )
    updates = plausible_updates.withColumn("snapshot", snapshot_key).join(
        first_arrivals, "snapshot"
    )
    # Perturb only updates after a run's first arrival, since that arrival is a model input.
    should_perturb = (F.col("run_date") > date(2026, 10, 12)) & (
        F.col("arrival_time") > F.col("first_arrival")
    )
    perturbed = updates.withColumn(
        "arrival_delay",
        F.col("arrival_delay") + F.when(should_perturb, 999).otherwise(0),
    )
    before, after = (
        collect_rows(predict(df, trips, stop_times)) for df in (updates, perturbed)
    )
    assert sorted(row[-2] for row in before) != sorted(row[-2] for row in after)
    assert {row[:2]: row[-1] for row in after} == pytest.approx(
        {row[:2]: row[-1] for row in before}, rel=1e-6
    )


@pytest.mark.parametrize(
    "report", [final_delay_prediction, late_run_risk, route_delay_forecast]
)
def test_predictions_are_finite_without_history(spark, odd_dir, report):
    predictions = [row[-1] for row in collect_rows(report(spark, odd_dir))]
    assert predictions and all(map(math.isfinite, predictions))


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_route_profiles_match_reference_and_form_compact_clusters(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    bands = list(DAY_BANDS)
    updates = timed_updates(data_dir, plausible_only=False).assign(
        late=lambda df: df.arrival_delay > 300
    )
    hours = (
        updates.arrival_time.dt.tz_localize("UTC").dt.tz_convert("Europe/Paris").dt.hour
    )
    band = np.select(
        [hours.between(4, 9), hours.between(10, 14), hours.between(15, 19)],
        bands[:3],
        "night",
    )
    profiles = updates.groupby(["route_id", band]).late.mean().unstack()
    profiles = profiles.apply(
        lambda late_rates: late_rates.fillna(updates.groupby("route_id").late.mean())
    )
    result = route_profile_clusters(spark, data_dir).toPandas()
    assert_columns_equal(result, profiles.reset_index(), ["route_id", *bands])

    points = result[bands].to_numpy()
    centroids = result.groupby("cluster")[bands].mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = ((points[:, None, :] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )
