"""Helpers for reading corpus tables, materializing results and passing input columns through operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtempo.storage.files import HadoopFileSystem
from railtempo.storage.scratch import materialize

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "embeddings": ["vec_id", "embedding", "label"],
    "labels": ["doc_id", "quality"],
    "pages": ["page_id", "url", "html"],
}

_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the expected columns from the Parquet file or directory `<data_dir>/<table_name>.parquet`.

    A single small file may have just one row group, which only one task can read, so it is repartitioned across
    all cores.
    """
    path = f"{data_dir}/{table_name}.parquet"
    fs = HadoopFileSystem(spark, data_dir)
    df = spark.read.parquet(path).select(*COLUMNS[table_name])
    if (
        fs.is_file(path)
        and sum(fs.sizes(data_dir, f"{table_name}.parquet")) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block, since they can be as large as the corpus."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately clean up the shuffle files used to compute it."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize results that will be joined back to the documents, and hint a shuffle hash join.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join also avoids sorting the text.
    """
    return materialize_and_free_shuffles(df).hint("shuffle_hash")


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies documents even if `doc_id` is null or maps to several texts."""
    return {
        "key": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
        "version": F.hash("text"),
    }


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add `working_cols` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns from the `row` struct and append `result_cols`, overwriting any with the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(input_cols | {name: F.col(name) for name in result_cols}).values()
    )
