"""Aggregate expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def set_fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit digest of a group's rows. The rows must be distinct.

    This allows sets of any size to be compared without collecting them into arrays.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    return F.struct(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit(1), *hash_inputs)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), *hash_inputs)).alias("low"),
    )


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that satisfy the condition."""
    return F.avg(condition.cast("double"))
