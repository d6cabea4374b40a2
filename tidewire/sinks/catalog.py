"""Catalog (warehouse) tables: create when missing, overwrite in batch, append as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database when missing (at ``location`` if given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def ensure_table(spark: SparkSession, database: str, table: str, ddl_columns: str,
                 fmt: str = "parquet", partitioned_by: str | None = None) -> str:
    """Creates ``database.table`` when missing; returns its qualified name."""
    name = f"`{database}`.`{table}`"
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING {fmt}{parts}")
    return name


def overwrite_table(df: DataFrame, qualified_name: str) -> None:
    """Replaces the table's rows with ``df`` (columns bound by position)."""
    df.write.insertInto(qualified_name, overwrite=True)


def overwrite_partitions(df: DataFrame, qualified_name: str) -> None:
    """Replaces those partitions of the table for which ``df`` has rows (columns bound by position)."""
    df.write.option("partitionOverwriteMode", "dynamic").insertInto(qualified_name, overwrite=True)


def stream_append_table(df: DataFrame, qualified_name: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Streams ``df`` into the table; the checkpoint makes a restart resume exactly."""
    return (df.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).toTable(qualified_name))


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None,
                       catalog: str | None = None) -> DataFrame:
    """Selects the catalog and database, then reads the table by name."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.table(name)
