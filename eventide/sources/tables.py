"""Reading the engine's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shipped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the event store, one row per stored copy."""
    return read_table(spark, folder, "shipped_events")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed log files, one row per line."""
    return read_table(spark, folder, "log_lines")


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records pushed over the loopback feed."""
    return read_table(spark, folder, "feed_records")
