"""As-of joins implemented by sorting the union of probes and events, avoiding a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.operators.ordered import (
    with_running_aggregates,
    running_last,
    materialize_and_check_skew,
)
from railtempo.operators.tasks import estimate_task_count


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    nearest: bool = False,
    split: bool | None = None,
) -> DataFrame:
    """Add a `match` struct to each probe: the latest event with the same keys at or before it, or null if none exists.

    `time_column` must be an integer column on both sides, with at most one event per key and time. With
    `nearest`, a later event is used if it is closer. `split` controls skew handling, as in `with_running_aggregates`.
    """
    payload = F.struct(*(name for name in events.columns if name not in keys))
    timeline = probes.withColumns(
        {"_is_probe": F.lit(True), "_tie": F.xxhash64(*probes.columns)}
    ).unionByName(
        events.select(
            *keys, time_column, F.lit(False).alias("_is_probe"), payload.alias("_event")
        ),
        allowMissingColumns=True,
    )
    if split is None:
        timeline, split = materialize_and_check_skew(timeline, keys)
        if not split:
            timeline = timeline.repartition(
                estimate_task_count(timeline.sparkSession, timeline.count()), *keys
            )

    last_event = running_last(F.col("_event"))
    timeline = with_running_aggregates(
        timeline, keys, [time_column, "_is_probe", "_tie"], {"match": last_event}, split
    )
    if nearest:
        reverse_timeline = timeline.withColumn("_countdown", -F.col(time_column))
        timeline = with_running_aggregates(
            reverse_timeline,
            keys,
            ["_countdown", "_is_probe", "_tie"],
            {"_next": last_event},
            split,
        )
        prev_event = F.col("match")
        next_event = F.col("_next")
        next_is_closer = prev_event.isNull() | (
            next_event[time_column] - F.col(time_column)
            < F.col(time_column) - prev_event[time_column]
        )
        timeline = timeline.withColumn(
            "match", F.when(next_is_closer, next_event).otherwise(prev_event)
        )
    return timeline.filter("_is_probe").select(*probes.columns, "match")
