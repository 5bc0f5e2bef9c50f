"""Parquet tables with idempotent full and partition-level overwrites. Retrying a write never duplicates rows."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from railtempo.operators.tuning import setting
from railtempo.storage.files import HadoopFileSystem

# Maximum concurrent partition writers per task. Above this limit, the task falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 24

# A row group is the smallest unit a task reads, so small row groups let many tasks parse one large file in parallel.
# By default, Parquet checks their size only every 100 rows, which is too infrequent for rows with binary file content.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that limits the row group size if the DataFrame has a binary column."""
    has_binary_column = any(
        isinstance(field.dataType, BinaryType) for field in df.schema
    )
    return df.write.options(**(_LARGE_ROW_OPTIONS if has_binary_column else {}))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class Table:
    """A directory of Parquet files with an explicit schema. Reads return no rows before the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def read(self) -> DataFrame:
        return self._load([self.path] if self.exists() else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._writer(df.select(*self._columns())).parquet(self.path)

    def _columns(self) -> list[str]:
        return ["`" + name.replace("`", "``") + "`" for name in self.schema.names]

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._columns())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return parquet_writer(df).mode("overwrite")


class PartitionedTable(Table):
    """A table stored in Hive-style partition directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.partition_by = list(partition_by)

    def replace(self, df: DataFrame) -> None:
        self._write(df, "static", clustered=False)

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Set `clustered` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        self._write(df, "dynamic", clustered)

    def replace_folders(
        self, df: DataFrame, directories: Collection[str], clustered: bool = False
    ) -> None:
        """Overwrite `directories`, which must have equal depth. Their partitions without new rows are truncated."""
        existing_files = self._data_files(directories)
        self.replace_partitions(df, clustered)
        # Each write generates new file names, so an old file that still exists is in a partition with no new rows.
        for partition_dir, file in {
            file.rpartition("/")[0]: file for file in existing_files
        }.items():
            if self.files.exists(f"{self.path}/{file}"):
                self.empty_partition(partition_dir)

    def _data_files(self, directories: Collection[str]) -> list[str]:
        if not directories or not self.exists():
            return []
        pattern = (
            "*/" * (len(self.partition_by) - 1 - next(iter(directories)).count("/"))
            + "*.parquet"
        )
        return [
            file
            for directory in directories
            for file in self.files.matching(self.path, f"{directory}/{pattern}")
        ]

    def empty_partition(self, partition_dir: str) -> None:
        """Truncate one partition, given its directory relative to the table root."""
        self._writer(
            empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
        ).parquet(f"{self.path}/{partition_dir}")

    def _write(self, df: DataFrame, mode: str, clustered: bool) -> None:
        df = df.select(*self._columns())
        if not clustered:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        with setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            OPEN_FILES_PER_TASK,
        ):
            self._writer(df).option("partitionOverwriteMode", mode).partitionBy(
                *self.partition_by
            ).parquet(self.path)


class DailyTable(PartitionedTable):
    """A table partitioned first by date. Any additional partition columns must have low cardinality."""

    @property
    def day_column(self) -> str:
        return self.partition_by[0]

    def days(self, below: str = "") -> list[date]:
        """Return the sorted partition dates, optionally only those containing a match for the glob `below`."""
        paths = self.files.matching(
            self.path, f"{self.day_column}=????-??-??/{below}".rstrip("/")
        )
        return sorted(
            {
                date.fromisoformat(path.partition("/")[0].partition("=")[2])
                for path in paths
            }
        )

    def day_path(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the entire table, or only the partitions for `days` without listing files in other partitions."""
        if days is None:
            return super().read()
        return self._load(
            [self.day_path(day) for day in sorted(set(days) & set(self.days()))]
        )

    def replace_days(
        self, df: DataFrame, days: Iterable[date], clustered: bool = False
    ) -> None:
        """Overwrite the partitions for `days` with `df`, truncating those that receive no rows."""
        partition_dirs = {f"{self.day_column}={day}" for day in days}
        self.replace_folders(df, partition_dirs, clustered or len(partition_dirs) == 1)

    def load_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Like `replace_days`, but also create an empty partition for each day without rows to mark it as loaded."""
        if days:
            self.replace_days(df, days)
        for day in set(days) - set(self.days()):
            self.empty_partition(f"{self.day_column}={day}")
