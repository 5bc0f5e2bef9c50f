"""Sessionization by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtempo.functions.clock import seconds_interval


def with_session_start(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add `session_start` to each span. Spans at most `gap_seconds` apart belong to the same session.

    Callers first aggregate their events to one span per key and `clock.slot` of width `gap_seconds`. No gap
    within a slot can end a session, and the number of spans per key is then bounded by the number of time
    slots, regardless of event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col(start_col) > max_previous_end + seconds_interval(gap_seconds), F.lit(True)
    )
    return spans.withColumn(
        "session_start", F.when(is_new_session, F.col(start_col))
    ).withColumn("session_start", F.max("session_start").over(window))
