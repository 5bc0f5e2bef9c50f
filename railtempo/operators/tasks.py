"""Task sizing by row count. Spark sizes tasks by compressed bytes, but rows are several times larger in memory."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the tasks needed to sort or group `row_count` rows without spilling or leaving useful cores idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), usable_cores, 1)
