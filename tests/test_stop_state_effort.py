"""Test that the stop state upsert bounds task memory by sorting small input splits."""

import pyarrow.parquet as pq

from railtempo.jobs.update_tables import stop_state_upsert
from railtempo.operators import tuning
from tests.conftest import settings
from tests.support.build import make_arrow_table
from tests.support.by_hand import arrives
from tests.support.compare import assert_rows_equal
from tests.support.effort import effort_of


def test_sort_memory_per_task_is_bounded_at_low_parallelism(
    spark, tmp_path, monkeypatch
):
    updates = [arrives("t", "A", "08:00", delay) for delay in range(120_000)]
    pq.write_table(
        make_arrow_table("trip_updates", updates),
        tmp_path / "trip_updates.parquet",
        row_group_size=5000,
    )
    monkeypatch.setattr(tuning, "SORTED_SPLIT_BYTES", 50_000)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}), effort_of(
        spark
    ) as metrics:
        assert_rows_equal(
            stop_state_upsert(spark, str(tmp_path)).select("arrival_delay"),
            [(len(updates) - 1,)],
        )
    assert metrics.task_memory < 40 * len(updates)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
