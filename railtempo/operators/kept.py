"""Caching for DataFrames that are joined repeatedly in iterative algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from railtempo.operators.joins import get_shuffle_partitions


@contextmanager
def kept_by_key(table: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache a table, partitioned and sorted by `keys`, and unpersist it on exit.

    A join on exactly these keys then shuffles only the other side, and neither side is broadcast.
    """
    cached_df = (
        table.repartition(get_shuffle_partitions(table.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached_df.count()
        yield cached_df.hint("merge")
    finally:
        cached_df.unpersist()
