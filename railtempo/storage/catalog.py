"""Register the gold tables so they can be queried by name."""

from collections.abc import Iterable

from railtempo.storage.lake import GOLD_MODELS, Lake
from railtempo.storage.tables import PartitionedTable


def create_temp_views(lake: Lake, models: Iterable[str] = GOLD_MODELS) -> None:
    """Create a temporary view for each model in the lake's Spark session."""
    for model in models:
        lake.gold(model).read().createOrReplaceTempView(model)


def register_external_tables(
    lake: Lake, database: str, models: Iterable[str] = GOLD_MODELS
) -> None:
    """Register the models as external tables, visible to every session that shares the cluster's catalog."""
    catalog = lake.spark.catalog
    lake.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
    )
    for model in models:
        table = lake.gold(model)
        table_name = f"{database}.{model}"
        is_partitioned = isinstance(table, PartitionedTable)
        if not catalog.tableExists(table_name):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(table.partition_by)})"
                if is_partitioned
                else ""
            )
            lake.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet {partition_clause} "
                "LOCATION :path",
                {"name": table_name, "path": table.path},
            )
        if is_partitioned:
            catalog.recoverPartitions(table_name)
        catalog.refreshTable(table_name)
