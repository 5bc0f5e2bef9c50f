"""Tests that results stay correct when shuffle files are lost mid-stage and tasks are retried."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from railtempo.llm.substrings import remove_repeated_passages
from tests.conftest import settings
from tests.support.compare import assert_rows_equal

NUM_TASKS = 47


@contextmanager
def shuffles_lost_once(spark) -> Iterator[threading.Event]:
    """Unregister all shuffle outputs once, while a stage with `NUM_TASKS` tasks is reading them.

    Yields an event that is set after the outputs have been unregistered.
    """
    status_tracker = spark.sparkContext.statusTracker()
    shuffle_lost = threading.Event()
    stop_event = threading.Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss() -> None:
        while not shuffle_lost.is_set() and not stop_event.wait(0.005):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            if any(
                stage.numTasks == NUM_TASKS and stage.numCompletedTasks
                for stage in stages
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                shuffle_lost.set()

    watcher = threading.Thread(target=inject_shuffle_loss)
    watcher.start()
    try:
        yield shuffle_lost
    finally:
        stop_event.set()
        watcher.join()


def test_removes_repeated_passages_when_task_retry_reorders_rows(spark, tmp_path):
    num_pairs = 1000
    num_words = 5
    attempt_marker = tmp_path / "tried"

    def generate_duplicate_pairs(batches):
        # Mimic a shuffle: every attempt yields the same rows, but duplicates are adjacent only in the first.
        sort_key = (lambda doc_id: doc_id % 2) if attempt_marker.exists() else None
        attempt_marker.touch()
        ids = sorted(
            (doc_id for batch in batches for doc_id in batch["id"].to_pylist()),
            key=sort_key,
        )
        texts = [
            " ".join(f"w{doc_id // 2}-{i}" for i in range(num_words)) for doc_id in ids
        ]
        yield pa.record_batch({"doc_id": ids, "text": texts})

    docs_df = spark.range(2 * num_pairs, numPartitions=1).mapInArrow(
        generate_duplicate_pairs, "doc_id long, text string"
    )
    conf = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(num_pairs),
    }
    with settings(spark, conf), shuffles_lost_once(spark) as shuffle_lost:
        result_df = remove_repeated_passages(docs_df, num_words)
    assert shuffle_lost.is_set()
    assert_rows_equal(
        result_df.groupBy("n_removed").count(), [(num_words, 2 * num_pairs)]
    )
