"""Ordered outputs.

A global ``row_number()`` window would pull every row into one task. The
position of a row is instead computed from the range-partitioned sort: each
sorted partition counts its rows, the counts (one row per partition, so a
proven small table) give each partition's starting offset, and a row's
position is that offset plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize


def by_event_time(events: DataFrame) -> DataFrame:
    """Ascending numeric event time, NULLs first, ties by ``doc_id``."""
    return events.orderBy(F.col("event_ms").asc_nulls_first(), F.col("doc_id").asc())


def by_event_text(events: DataFrame) -> DataFrame:
    """Legacy order: raw timestamp text (code points), NULLs first, then ``doc_id``."""
    return events.orderBy(F.col("event_time").asc_nulls_first(), F.col("doc_id").asc())


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Sort by ``order`` and add the 1-based position of each row.

    The sorted rows are materialised so that partition numbers and in-
    partition indexes are fixed before the offsets are joined back.
    """
    sorted_rows = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id()))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_part = F.col("_idx") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (sorted_rows.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + in_part + F.lit(1)).cast("bigint"))
            .drop("_part", "_idx", "_offset")
            .orderBy(name))
