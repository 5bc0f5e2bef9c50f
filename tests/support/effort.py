"""Measure the Spark jobs run in a block of code, using stage metrics from the session's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    task_memory: int = 0
    result_bytes: int = 0


@contextmanager
def effort_of(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the block exits.

    `task_memory` is the highest per-stage mean of the tasks' peak execution memory, in bytes.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()

    def iter_stages_newest_first() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            [], False, False, empty_quantiles, []
        )
        return (stages.apply(i) for i in range(stages.size()))

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.result_bytes += stage.resultSize()
        metrics.task_memory = max(
            metrics.task_memory,
            stage.peakExecutionMemory() // max(stage.numCompleteTasks(), 1),
        )
