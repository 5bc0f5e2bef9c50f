"""Route-level delay models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import local_time
from railtempo.operators.joins import lookup_join
from railtempo.plans.forecasts.holdout import held_out
from railtempo.plans.observed import (
    RUN_KEY,
    filter_arrivals,
    first_and_final_delays,
    is_late,
    is_plausible,
    mean_from_totals,
)
from railtempo.plans.planned import with_route
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize, materialize_with_metric

# Prior weights in days. Route baselines shrink towards the network baseline, and weekday factors towards 1.
ROUTE_PRIOR_DAYS, WEEKDAY_PRIOR_DAYS = 4, 100

# Local hours in each time-of-day band.
DAY_BANDS = {
    "morning": range(4, 10),
    "midday": range(10, 15),
    "evening": range(15, 20),
    "night": [*range(20, 24), *range(4)],
}
CLUSTERS = 4
_CLUSTERING_SEED = 7


def fit_carryover(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each run's final delay on its first arrival delay, per route."""
    y, x = "final_delay", "first_delay"
    x_varies, y_varies = (F.min(name) < F.max(name) for name in (x, y))
    return (
        with_route(first_and_final_delays(trip_updates), trips)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("runs"),
            F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def forecast_route_days(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the actual and forecast mean delay per route and held-out day, fitted on the training period.

    The forecast is the route's median daily delay multiplied by a weekday factor, each shrunk towards a prior. The
    median is used because a few disrupted days skew a route's mean far above its typical daily delay.
    """
    run_totals = (
        filter_arrivals(trip_updates)
        .filter(is_plausible())
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("updates"), F.sum("arrival_delay").alias("delay_sum"))
    )
    route_days = materialize(
        with_route(run_totals, trips)
        .groupBy("route_id", "run_date")
        .agg(mean_from_totals().alias("actual_delay"))
        .withColumns(
            {"held_out": held_out(trip_updates), "weekday": F.weekday("run_date")}
        )
    )
    training_set = route_days.filter(~F.col("held_out"))
    route_medians, network_baseline = materialize_with_metric(
        training_set.groupBy("route_id").agg(
            F.median("actual_delay").alias("median"), F.count("*").alias("days")
        ),
        F.coalesce(
            F.try_divide(F.sum(F.col("median") * F.col("days")), F.sum("days")),
            F.lit(0.0),
        ),
    )
    abs_delay = F.abs("actual_delay")
    ratio = F.try_divide(
        F.avg(abs_delay),
        F.lit(training_set.agg(F.avg(abs_delay)).first()[0]).cast("double"),
    )
    weekday_factors = training_set.groupBy("weekday").agg(
        _shrink_to_prior(ratio, F.count("*"), 1.0, WEEKDAY_PRIOR_DAYS).alias("factor")
    )

    route_baseline = _shrink_to_prior(
        F.col("median"), F.col("days"), network_baseline, ROUTE_PRIOR_DAYS
    )
    test_set = lookup_join(
        route_days.filter("held_out").join(route_medians, "route_id", "left"),
        weekday_factors,
        "weekday",
        "left",
    )
    forecast = route_baseline * F.coalesce("factor", F.lit(1.0))
    return test_set.select(
        "route_id", "run_date", "actual_delay", forecast.alias("forecast_delay")
    )


def _shrink_to_prior(
    estimate: Column, weight: Column, prior: float, prior_weight: int
) -> Column:
    """Return the weighted average of an estimate and its prior, or the prior if the estimate is null."""
    return F.coalesce(
        (estimate * weight + prior * prior_weight) / (weight + prior_weight),
        F.lit(prior),
    )


def lateness_profiles(trip_updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute each route's share of late arrivals per time-of-day band, using its overall share for empty bands."""
    hourly_counts = (
        filter_arrivals(trip_updates)
        .groupBy("trip_id", F.hour(local_time("arrival_time")).alias("hour"))
        .agg(F.count("*").alias("updates"), F.count_if(is_late()).alias("late"))
    )

    def late_share(hours: list[int]) -> Column:
        late_count, update_count = (
            F.sum(F.when(F.col("hour").isin(hours), F.col(name)))
            for name in ("late", "updates")
        )
        return F.coalesce(late_count / update_count, mean_from_totals("late"))

    shares = (late_share(list(hours)).alias(band) for band, hours in DAY_BANDS.items())
    return with_route(hourly_counts, trips).groupBy("route_id").agg(*shares)


def cluster_profiles(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster the route profiles with k-means and add the assigned `cluster`."""
    profiles, route_count = materialize_with_metric(profiles, F.count("*"))
    if not route_count:
        return profiles.withColumn("cluster", F.lit(0))
    feature_vectors = profiles.withColumn(
        "features", array_to_vector(F.array(*DAY_BANDS))
    )
    k_means = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        maxIter=100,
        tol=1e-4,
        seed=_CLUSTERING_SEED,
    )
    return k_means.fit(feature_vectors).transform(feature_vectors).drop("features")


def delay_carryover_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per route, how much of a run's initial delay propagates to its last stop."""
    return fit_carryover(*read_tables(spark, data_dir, "trip_updates", "trips"))


def route_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forecast and actual daily delay of every route for the last three weeks."""
    return forecast_route_days(*read_tables(spark, data_dir, "trip_updates", "trips"))


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes by their time-of-day lateness profile."""
    return cluster_profiles(
        lateness_profiles(*read_tables(spark, data_dir, "trip_updates", "trips"))
    )
