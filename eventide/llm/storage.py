"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint root and read it back.

    Cuts lineage: what is read later no longer depends on executors that were
    lost, nor on how often Spark would have recomputed the plan.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Stored rows with a number of their own, and the name of its column."""
    name = free_name(df, name)
    return store(df.withColumn(name, F.monotonically_increasing_id()), name), name
