"""Read input tables by name."""

from pyspark.sql import DataFrame, SparkSession

from railtempo.schemas import INPUT_TABLES
from railtempo.sources.loaded import read_lake_table
from railtempo.storage.files import HadoopFileSystem, escape_glob
from railtempo.storage.lake import Lake

BYTES_PER_BATCH_SETTING = "spark.railtempo.maxBytesPerBatch"
DEFAULT_BYTES_PER_BATCH = 64 << 30


def find_lake_for_table(spark: SparkSession, data_dir: str, name: str) -> Lake | None:
    """Return the lake rooted at `data_dir`, or None if there is no lake or `<data_dir>/<name>.parquet` exists."""
    path = f"{data_dir}/{name}.parquet"
    lake = Lake(spark, data_dir)
    return (
        lake
        if not HadoopFileSystem(spark, path).exists(path) and lake.exists()
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet` with its declared schema.

    `data_dir` may also be a lake root, in which case the table is read from the data loaded into that lake.
    A missing table raises an error in both cases.
    """
    schema = INPUT_TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    if lake := find_lake_for_table(spark, data_dir, name):
        return read_lake_table(lake, name)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a streaming micro-batch, in bytes."""
    return int(spark.conf.get(BYTES_PER_BATCH_SETTING, str(DEFAULT_BYTES_PER_BATCH)))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    schema = INPUT_TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source only accepts directories and globs, so match a single file with a glob.
        path = f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", get_max_batch_bytes(spark))
        .parquet(path)
    )
