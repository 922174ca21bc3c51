"""Access to the listing tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_exports")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def amenity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "amenity_aliases")
