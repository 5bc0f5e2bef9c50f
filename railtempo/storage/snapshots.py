"""A versioned table with atomic commits, for merges that overwrite their own input."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtempo.storage.files import HadoopFileSystem
from railtempo.storage.tables import Table, empty_dataframe

NUM_VERSION_SLOTS = 3


class SnapshotTable:
    """A table whose versions rotate through three directories.

    Each new version overwrites the oldest and becomes visible once its commit file exists. Readers therefore
    always see a complete version, even if a writer fails, and a query started on one version can finish while
    the next two are committed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.files = HadoopFileSystem(spark, path)

    def version(self) -> int:
        """Return the current version, which equals the number of commits so far."""
        commit_files = self.files.matching(self.path, "slot-*/_commit-*.json")
        return max(
            (
                int(name.removesuffix(".json").rpartition("-")[2])
                for name in commit_files
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        version = self.version()
        return (
            self._slot(version).read()
            if version
            else empty_dataframe(self.spark, self.schema)
        )

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        version = self.version()
        return (
            json.loads(self.files.read_text(self._commit_file(version)))
            if version
            else {}
        )

    def commit(self, df: DataFrame, **notes: Any) -> None:
        """Atomically commit `df` as a new version, with the metadata in `notes` (e.g. which input it covers)."""
        version = self.version() + 1
        self._slot(version).replace(df)
        self.files.publish_text(
            self._commit_file(version), json.dumps(notes, default=str)
        )

    def _slot(self, version: int) -> Table:
        return Table(
            self.spark, f"{self.path}/slot-{version % NUM_VERSION_SLOTS}", self.schema
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/slot-{version % NUM_VERSION_SLOTS}/_commit-{version}.json"
