"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.storage.scratch import materialize

ROWS_PER_SALT = 256
_MAX_COALESCE_PARTITIONS = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that must not be coalesced, with at least one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _clear_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more partitions than exist moves no data, but hides the partitioning from the planner.
    return df.coalesce(_MAX_COALESCE_PARTITIONS)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits the
    skewed partitions of `df`, but only if both sides read directly from the join's own shuffle and no downstream
    operator relies on that shuffle. A lookup table just aggregated by the join key violates the first condition,
    and a subsequent group-by violates the second, so partitioning is cleared on both the lookup table and the result.

    With `null_safe`, null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_df = _clear_partitioning(lookup_df)
    if not null_safe:
        return _clear_partitioning(df.join(lookup_df, keys, how))
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return _clear_partitioning(
        df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
            *key_aliases.values()
        )
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys whose output is far larger than their input.

    AQE considers only input sizes and would process such a key in a single task. Instead, each key gets one salt
    per `ROWS_PER_SALT` left rows. Left rows are salted by hashing the `salt_by` column, and right rows are replicated
    across all salts. The result keeps the `salt` column and is partitioned by the join keys and `salt`.
    """
    hot_key_counts = left.groupBy(*keys).count().filter(F.col("count") > ROWS_PER_SALT)
    hot_keys = materialize(
        hot_key_counts.select(
            *keys, F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
        )
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    partition_count = get_shuffle_partitions(left.sparkSession)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, hot_keys, keys, "left")
            .withColumn("salt", salt)
            .drop("_salts")
        )
        return salted.repartition(partition_count, *keys, "salt")

    left_salt = F.pmod(F.xxhash64(salt_by), salt_count)
    right_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return salt_and_repartition(left, left_salt).join(
        salt_and_repartition(right, right_salts), [*keys, "salt"]
    )
