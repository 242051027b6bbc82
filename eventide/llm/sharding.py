"""Contiguous shards of nearly equal size.

Rows are sorted by range partitioning. Each partition sums its sizes, running
sums over these totals, one row per partition, give every partition its offset,
and the line of bytes is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import store


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; one for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def balanced_shards(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0) to every row.

    Shards follow each other in the order of column ``order``, nulls first. A row
    belongs to the shard in which its middle byte falls, so shards differ from
    their target by less than the largest row. ``size`` must be positive. Rows of
    equal ``order`` may stand in either order, fixed once the result is written.
    All other columns of ``rows`` are carried along, so pass only what is needed;
    columns that are named ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    held = rows.select(F.col(order).alias("key"), F.col(size).cast("long").alias("bytes"),
                       F.struct(*names).alias("row"))
    placed = store(held.orderBy(F.col("key").asc_nulls_first())
                   .select("bytes", "row", F.spark_partition_id().alias("part"),
                           F.monotonically_increasing_id().alias("place")), "shard-order")
    totals = placed.groupBy("part").agg(F.sum("bytes").alias("part_bytes"),
                                        F.count(F.lit(1)).alias("part_rows"))
    so_far = Window.orderBy("part")
    offsets = totals.select(
        "part", (F.sum("part_bytes").over(so_far) - F.col("part_bytes")).alias("bytes_before"),
        (F.sum("part_rows").over(so_far) - F.col("part_rows")).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("place")
    middle = (F.col("bytes_before") + F.sum("bytes").over(within)) * 2 - F.col("bytes")
    cut = (placed.join(F.broadcast(offsets), "part")  # one row per partition of the sort
           .select("row", "all_bytes", middle.alias("middle"),
                   (F.col("rows_before") + F.row_number().over(within) - 1).alias("index"))
           .withColumn("shard", F.expr(f"middle * {shards} div (all_bytes * 2)").cast("int")))
    firsts = cut.groupBy("shard").agg(F.min("index").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "row.*", "shard", (F.col("index") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder for each shard below ``path``; its files follow the order of its rows."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
