"""A date-partitioned table that stays readable during small-file compaction."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtempo.schemas import DATE, INT, struct
from railtempo.storage.snapshots import SnapshotTable
from railtempo.storage.tables import DailyTable, empty_dataframe

TARGET_FILE_BYTES = 128 << 20
# A partition needs compaction if it has more than one file plus one per MIN_FILE_BYTES of data.
MIN_FILE_BYTES = 32 << 20


class CompactableTable(DailyTable):
    """A daily table that serves reads from a staging copy during compaction, as partition overwrites aren't atomic.

    Compaction stages the compacted partitions next to the table and commits their dates to a journal. `read` then
    uses the staged partitions until they have been written back and the journal is cleared. If compaction is
    interrupted, the next writer completes the write-back first.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, ["run_date"])
        self._copy = DailyTable(spark, f"{path}.compacting/days", schema, ["run_date"])
        self._journal = SnapshotTable(
            spark, f"{path}.compacting/journal", struct(run_date=DATE, files=INT)
        )

    def file_sizes(self, day: date) -> list[int]:
        """Return the size in bytes of each data file visible to readers for `day`."""
        return self.files.sizes(
            (self._copy if day in self._copied() else self).day_path(day), "*.parquet"
        )

    def days(self, below: str = "") -> list[date]:
        return sorted({*super().days(below), *self._copied()})

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        if not (staged_days := self._copied()):
            return super().read(days)
        requested_days = set(self.days() if days is None else days)
        return (
            super()
            .read(requested_days - set(staged_days))
            .union(self._copy.read(requested_days & set(staged_days)))
        )

    def compact(self, days: Iterable[date]) -> None:
        """Compact any of the given date partitions that have too many files, leaving the data unchanged."""
        self._finish()
        sizes_by_day = {day: self.file_sizes(day) for day in days}
        fragmented = {
            day: sizes
            for day, sizes in sizes_by_day.items()
            if len(sizes) > 1 + sum(sizes) // MIN_FILE_BYTES
        }
        if fragmented:
            file_counts = {
                day: 1 + sum(sizes) // TARGET_FILE_BYTES
                for day, sizes in fragmented.items()
            }
            self._copy.replace_partitions(
                self._in_files(self.read(file_counts), file_counts), clustered=True
            )
            self._note(file_counts)
            # Small files are mostly overhead, so a partition may have shrunk enough to need even fewer files.
            self.compact(file_counts)

    def replace_folders(
        self, df: DataFrame, folders: Collection[str], clustered: bool = False
    ) -> None:
        self._finish()
        super().replace_folders(df, folders, clustered)

    def _write(self, df: DataFrame, mode: str, clustered: bool) -> None:
        self._finish()
        super()._write(df, mode, clustered)

    def _in_files(self, df: DataFrame, file_counts: dict[date, int]) -> DataFrame:
        """Repartition each day's rows according to its target file count."""
        num_files = F.create_map(
            *(F.lit(value) for entry in file_counts.items() for value in entry)
        )[F.col("run_date")]
        return df.repartition(
            sum(file_counts.values()),
            "run_date",
            F.pmod(F.xxhash64(*self.schema.names), num_files),
        )

    def _copied(self) -> dict[date, int]:
        return {
            date.fromisoformat(day): num_files
            for day, num_files in self._journal.notes().get("files", [])
        }

    def _note(self, file_counts: dict[date, int]) -> None:
        self._journal.commit(
            empty_dataframe(self.spark, self._journal.schema),
            files=list(file_counts.items()),
        )

    def _finish(self) -> None:
        if file_counts := self._copied():
            super()._write(
                self._in_files(self._copy.read(file_counts), file_counts),
                "dynamic",
                clustered=True,
            )
            self._note({})
            self._copy.replace(empty_dataframe(self.spark, self.schema))
