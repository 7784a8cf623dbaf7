"""Write results as Parquet and register them as external tables in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickstrata.sources import files


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Overwrite the Parquet table at ``root/name`` and return its path."""
    path = files.join(root, name)
    df.write.parquet(path, mode="overwrite")
    return path


def quote_identifier(*parts: str) -> str:
    """Quote and escape a database or table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_tables(
    spark: SparkSession, database: str, locations: Mapping[str, str]
) -> list[str]:
    """Register an external table for each location and return the database's table names.

    An existing table is recreated to pick up schema or location changes. A managed table with
    the same name raises ``ValueError``, because dropping it would delete its files.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name, location in locations.items():
        table = quote_identifier(database, name)
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType == "MANAGED":
                raise ValueError(f"{table} is a managed table and won't be dropped")
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(
            table, path=files.qualify_path(spark, location), source="parquet"
        )
    tables_df = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").filter(
        "NOT isTemporary"
    )
    return sorted(row.tableName for row in tables_df.collect())
