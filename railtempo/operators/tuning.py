"""Spark configuration overrides scoped to a single step."""

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SORTED_SPLIT_BYTES = 16 << 20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_ref_counts: Counter[tuple[int, str]] = Counter()
_original_values: dict[tuple[int, str], str | None] = {}
_lock = threading.Lock()


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Override a Spark setting. Concurrent contexts share the first override; the last to exit restores the original."""
    key = id(spark), name
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                original_value = _original_values.pop(key)
                (
                    spark.conf.unset(name)
                    if original_value is None
                    else spark.conf.set(name, original_value)
                )


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size so that the sort needed to find each group's maximum struct fits in task memory."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return setting(spark, _SPLIT_SETTING, min(configured_bytes, SORTED_SPLIT_BYTES))
