"""Time-based train/test split."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS = 21


def held_out(trip_updates: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Return a predicate for rows whose `run_date` falls in the last `days` days of the history."""
    max_date = trip_updates.agg(F.max("run_date")).first()[0]
    return (
        F.lit(False)
        if max_date is None
        else F.col("run_date") > F.lit(max_date - timedelta(days=days))
    )
