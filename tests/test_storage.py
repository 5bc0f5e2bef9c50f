"""Test scratch tables and atomic table commits."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from railtempo.jobs.bronze import land_archives
from railtempo.operators.forest import find_roots
from railtempo.operators.parallel import run_in_parallel
from railtempo.schemas import LONG, struct
from railtempo.storage.merged import MERGES_PER_COMPACTION, MergeOnReadTable
from railtempo.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
)
from tests.conftest import settings
from tests.support.build import MONDAY, make_download, make_dataframe, make_zip
from tests.support.compare import assert_rows_equal


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_only_scoped_or_released_scratch_tables_are_deleted(spark, tmp_path):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(1).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(unscoped_df),
            *run_in_parallel(spark, lambda: materialize(external_df)),
        ]
    assert exists(unscoped_df) and not any(map(exists, scoped_dfs))
    release(external_df)
    release(unscoped_df)
    assert exists(external_df) and not exists(unscoped_df)


def test_iterative_operator_retains_only_input_and_result_tables(spark):
    chain_df = materialize(
        spark.range(9).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    )
    scratch_dir = Path(new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.iterdir())
    assert_rows_equal(
        find_roots(parents=chain_df), [(node, 0, node) for node in range(9)]
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1 and chain_df.count() == 9


def test_failed_commit_leaves_previous_version_readable(spark, lake):
    table = lake.snapshots("counter", struct(id=LONG))
    assert table.read().isEmpty() and table.notes() == {}
    for version in range(1, 6):
        table.commit(
            table.read().union(spark.range(version, version + 1)), covers=version
        )
    with pytest.raises(Exception, match="on purpose"):
        table.commit(
            table.read().withColumn("id", F.raise_error("on purpose").cast("long")),
            covers=6,
        )
    assert_rows_equal(table.read(), [(version,) for version in range(1, 6)])
    assert table.notes() == {"covers": 5}


def test_merge_deltas_are_periodically_compacted_into_base(spark, lake):
    table = MergeOnReadTable(
        spark, f"{lake.root}/numbers", struct(id=LONG), lambda df: df.distinct()
    )
    num_merges = 2 * MERGES_PER_COMPACTION + 2
    for i in range(num_merges):
        table.merge(spark.range(i, i + 2, numPartitions=1), last=i)
    assert_rows_equal(table.read(), [(number,) for number in range(num_merges + 1)])
    assert table.base.version() == 2 and table.notes() == {"last": num_merges - 1}


def test_large_archive_member_is_read_in_multiple_partitions(spark, lake):
    # Use synthetic random bytes so the member stays large after compression.
    archive = make_zip(
        {"stop_times.txt": b"trip_id\n" + random.Random(1).randbytes(20 << 20)}
    )
    land_archives(
        lake,
        make_dataframe(
            spark, "timetable_archives", [make_download(1, 1, MONDAY, archive)]
        ),
        [MONDAY],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            lake.members().read().select(F.spark_partition_id()).distinct().count() >= 3
        )
