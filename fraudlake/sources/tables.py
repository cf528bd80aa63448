"""Reading named tables from a table folder or the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlake.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads a table of the folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def scan_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Reads a whole table registered in the session catalog."""
    return spark.table(f"{database}.{table}")
