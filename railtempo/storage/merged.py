"""A merge-on-read table that avoids a full rewrite for each small merge."""

from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtempo.schemas import LONG, struct
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import Table

MERGES_PER_COMPACTION = 8


class MergeOnReadTable:
    """A base snapshot plus a few deltas, merged by `combine` at read time.

    `combine` must return the same result whether or not it was first applied to subsets of its input. Each merge
    writes a delta, which becomes visible once committed to the journal. Deltas are periodically compacted into the
    base, and their directories are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = combine
        self.base = SnapshotTable(spark, f"{path}/base", schema)
        self.journal = SnapshotTable(spark, f"{path}/journal", struct(id=LONG))

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest merge."""
        return self.journal.notes()

    def read(self) -> DataFrame:
        dfs = [self.base.read()] if self.base.version() else []
        dfs += [self._delta(version).read() for version in self._pending()]
        if len(dfs) <= 1:
            return dfs[0] if dfs else self.base.read()
        return self.combine(reduce(DataFrame.union, dfs)).select(*self.schema.names)

    def merge(self, df: DataFrame, **notes: Any) -> None:
        """Merge `df`, committing it atomically with the metadata in `notes` (e.g. which input was merged)."""
        version = self.journal.version() + 1
        if len(self._pending()) >= MERGES_PER_COMPACTION:
            self.base.commit(self.read(), through=version - 1)
        self._delta(version).replace(self.combine(df))
        self.journal.commit(
            self.spark.range(version, version + 1, numPartitions=1), **notes
        )

    def _pending(self) -> range:
        return range(
            self.base.notes().get("through", 0) + 1, self.journal.version() + 1
        )

    def _delta(self, version: int) -> Table:
        return Table(
            self.spark,
            f"{self.path}/delta-{version % (2 * MERGES_PER_COMPACTION)}",
            self.schema,
        )
