"""Access to the raw tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str):
    """Schema of a raw table, taken from its Parquet footer (no data is read)."""
    return spark.read.parquet(table_path(folder, name)).schema
