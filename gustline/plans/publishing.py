"""Publish warehouse tables as managed tables in the Spark catalog."""

from gustline.plans.incremental import BRONZE_BY_LOAD, SILVER_BY_LOAD
from gustline.sources.warehouse import Warehouse
from gustline.tables import BRONZE, CORE_TABLES, SILVER

_LOWER_LAYERS = (BRONZE, BRONZE_BY_LOAD, SILVER, SILVER_BY_LOAD)


def publish_tables(
    warehouse: Warehouse, database: str, table_format: str = "parquet"
) -> list[str]:
    """Copy all layers into a database, overwriting earlier copies, and return the table names.

    Nothing is copied unless all five gold tables exist. Bronze and silver are copied in whichever
    variants exist: full refresh, incremental, or both.

    Args:
        database: Target database. Must differ from the one the warehouse is registered in.
        table_format: Any format the cluster supports. With a transactional one, such as ``delta``,
            readers keep seeing the old copy of a table until the new one is complete.
    """
    if database == warehouse.database:
        raise ValueError(
            f"The warehouse itself is listed in {database}; publish to another one"
        )
    gold_tables = [
        table for table in CORE_TABLES.values() if table not in _LOWER_LAYERS
    ]
    tables = [*filter(warehouse.exists, _LOWER_LAYERS), *gold_tables]
    sources = [(table, warehouse.read(table)) for table in tables]
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, df in sources:
        partition_columns = [
            column for column in table.partition_by if column in table.columns
        ]
        qualified_name = f"`{database}`.{table.name}"
        df.write.saveAsTable(
            qualified_name, table_format, "overwrite", partition_columns or None
        )
    return [f"{database}.{table.name}" for table, _ in sources]
