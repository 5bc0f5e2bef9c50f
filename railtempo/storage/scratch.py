"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from railtempo.storage.files import HadoopFileSystem
from railtempo.storage.tables import parquet_writer

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "railtempo.scratchScope"

# Only paths generated by this module in the current run are tracked here, and only tracked paths are ever deleted.
_scopes: dict[str, list[str]] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            if (
                not checkpoint_dir
                and spark.sparkContext.master.partition("[")[0] != "local"
            ):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            app_dir = f"{(checkpoint_dir or tempfile.gettempdir()).rstrip('/')}/railtempo-{uuid.uuid4().hex}"
            HadoopFileSystem(spark, app_dir).create_temporary_folder(app_dir)
            _application_folders[key] = app_dir
        return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, valid until the application or enclosing `scratch_scope` ends."""
    path = f"{_get_application_folder(spark)}/{uuid.uuid4().hex}"
    if (
        _scopes
        and (scope_id := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY))
        in _scopes
    ):
        _scopes[scope_id].append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written by the block and its concurrent steps when it exits successfully."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    parent_scope_id, _scopes[scope_id] = sc.getLocalProperty(_SCOPE_PROPERTY), []
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_id)
    try:
        yield
        for path in _scopes[scope_id]:
            HadoopFileSystem(spark, path).remove_scratch(path)
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_scope_id)
        del _scopes[scope_id]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage.

    Unlike an RDD checkpoint, a Parquet table gives the optimizer accurate size statistics and supports
    column pruning downstream.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    parquet_writer(df).parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[materialized] = path
    return materialized


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and then delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            return _write_and_read_back(operator(*args, **kwargs), path)

    return wrapper


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read again. No-op for other DataFrames."""
    if path := _table_paths.pop(df, None):
        HadoopFileSystem(df.sparkSession, path).remove_scratch(path)


def materialize_with_metric(
    df: DataFrame, metric: Column, replacing: DataFrame | None = None
) -> tuple[DataFrame, object]:
    """Materialize `df` and return it with an aggregate `metric` computed in the same pass.

    In a loop, pass the previous iteration's result as `replacing` to release it after the write.
    """
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("value")))
    if replacing is not None:
        release(replacing)
    return materialized, observation.get["value"]
