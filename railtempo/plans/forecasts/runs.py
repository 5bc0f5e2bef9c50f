"""Run-level delay predictions.

Both models are small regressions on target encodings of the trip, route, start hour and weekday.
The encodings stay in DataFrames, so the fitted model has only a few coefficients regardless of the number of trips.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.functions.clock import HOUR
from railtempo.operators.joins import lookup_join
from railtempo.plans.forecasts.holdout import held_out
from railtempo.plans.observed import (
    RUN_KEY,
    final_runs,
    first_and_final_delays,
    is_late,
    is_plausible,
)
from railtempo.plans.planned import time_span, with_route
from railtempo.sources.tables import read_tables
from railtempo.storage.scratch import materialize, materialize_with_metric

# Smoothing for each target encoding: the weight of the global mean, in runs.
PRIOR_RUNS = {"trip_id": 20, "route_id": 30, "start_hour": 100, "weekday": 100}
RIDGE_PENALTY = 0.001


def _with_run_attributes(
    runs: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Add the run attributes that are known before departure."""
    start_time, end_time = time_span()
    trip_attributes = stop_times.groupBy("trip_id").agg(
        F.floor(start_time / HOUR).alias("start_hour"),
        F.log1p(F.count_distinct("stop_sequence")).alias("log_calls"),
        F.log1p((end_time - start_time) / HOUR).alias("log_hours"),
    )
    runs_with_route = with_route(
        runs.withColumn("weekday", F.weekday("run_date")), trips, "left"
    )
    return lookup_join(runs_with_route, trip_attributes, "trip_id", "left")


def _with_features(runs: DataFrame, *extra_features: Column) -> DataFrame:
    """Add an array of `features` for predicting `label`.

    Target encodings use the training period only. Each training run is also excluded from its own encodings
    (leave-one-out), since target leakage would otherwise make the model overweight them.
    """
    training_label = F.when(~F.col("held_out"), F.col("label"))
    runs, global_mean = materialize_with_metric(
        runs, F.coalesce(F.avg(training_label), F.lit(0.0))
    )
    enriched_runs, encodings = runs, []
    for key, prior_runs in PRIOR_RUNS.items():
        totals = runs.groupBy(key).agg(
            F.sum(training_label).alias(f"{key}_sum"),
            F.count(training_label).alias(f"{key}_runs"),
        )
        enriched_runs = lookup_join(enriched_runs, totals, key, null_safe=True)
        loo_sum = F.coalesce(f"{key}_sum", F.lit(0.0)) - F.coalesce(
            training_label, F.lit(0.0)
        )
        loo_count = F.col(f"{key}_runs") - training_label.isNotNull().cast("int")
        encodings.append(
            (loo_sum + prior_runs * global_mean) / (loo_count + prior_runs)
        )
    timetable_features = [
        F.isnull("log_hours"),
        F.coalesce("log_calls", F.lit(0.0)),
        F.coalesce("log_hours", F.lit(0.0)),
    ]
    features = F.array(
        *(
            value.cast("double")
            for value in (*extra_features, *encodings, *timetable_features)
        )
    )
    return materialize(enriched_runs.select(*runs.columns, features.alias("features")))


def _fitted_score(
    estimator: LinearRegression | LogisticRegression, runs: DataFrame
) -> Column:
    """Fit `estimator` on the training runs and return its linear predictor as a Column, or 0 if there are none."""
    training_set = runs.filter(~F.col("held_out")).select(
        "label", array_to_vector("features").alias("features")
    )
    if training_set.isEmpty():
        return F.lit(0.0)
    model = estimator.fit(training_set)
    terms = (
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))


def predict_final_delays(
    trip_updates: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Predict the final delay of each held-out run, given its first arrival delay."""
    runs = _with_run_attributes(
        first_and_final_delays(trip_updates), trips, stop_times
    ).withColumns(
        {
            "held_out": held_out(trip_updates),
            "label": (F.col("final_delay") - F.col("first_delay")).cast("double"),
        }
    )
    runs = _with_features(runs, F.col("first_delay"))
    prediction = F.col("first_delay") + _fitted_score(
        LinearRegression(regParam=RIDGE_PENALTY), runs
    )
    return runs.filter("held_out").select(
        *RUN_KEY, "first_delay", "final_delay", prediction.alias("predicted_delay")
    )


def predict_late_runs(
    trip_updates: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Predict the probability that each held-out run ends late, using only features known before departure."""
    outcomes = final_runs(trip_updates.filter(is_plausible())).withColumn(
        "late", is_late("final_delay")
    )
    runs = _with_run_attributes(outcomes, trips, stop_times).withColumns(
        {"held_out": held_out(trip_updates), "label": F.col("late").cast("double")}
    )
    runs = _with_features(runs)
    log_odds = _fitted_score(
        LogisticRegression(family="binomial", regParam=RIDGE_PENALTY), runs
    )
    return runs.filter("held_out").select(
        *RUN_KEY, "late", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def final_delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted and actual final delays for the last three weeks, training on the preceding days."""
    return predict_final_delays(
        *read_tables(spark, data_dir, "trip_updates", "trips", "stop_times")
    )


def late_run_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lateness probabilities and actual outcomes for the last three weeks, training on the preceding days."""
    return predict_late_runs(
        *read_tables(spark, data_dir, "trip_updates", "trips", "stop_times")
    )
