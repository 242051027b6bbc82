"""Keeping the deduplicated telemetry table current from the store as a stream.

Each micro-batch deduplicates its documents and appends those whose event key
is not yet in the table, so existing rows win. Only lines of one log file can share a
key, so the table is ordered by a hash of the file, and a batch is compared with the
rows of such files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.cleaning import deduplicate
from eventide.plans.refresh import REFRESH_COLUMNS, REFRESH_FIELDS
from eventide.session import materialize, use_utc
from eventide.streaming.batches import BatchTable

PART_COLUMN = "file_part"
PARTS = 1 << 16


def telemetry_table(spark: SparkSession, table_dir: str) -> BatchTable:
    """The table that the stream keeps current."""
    return BatchTable(spark, table_dir, f"{REFRESH_FIELDS}, {PART_COLUMN} int", [PART_COLUMN], split=False)


def refresh_batch(batch: DataFrame, batch_id: int, table: BatchTable) -> None:
    """Append the batch's events whose key the table does not hold yet."""
    use_utc(batch.sparkSession)
    part = F.pmod(F.xxhash64("source"), F.lit(PARTS)).cast("int")
    events = materialize(deduplicate(batch).select(*REFRESH_COLUMNS, part.alias(PART_COLUMN)), "batch")
    parts = events.where("source is not null").select(PART_COLUMN).distinct()  # PARTS at most
    low, high = parts.agg(F.min(PART_COLUMN), F.max(PART_COLUMN)).first()  # lets the reader skip what lies outside
    earlier = (table.read().where(F.col(PART_COLUMN).between(low, high))
               .join(F.broadcast(parts), PART_COLUMN, "left_semi").select("event_key"))
    table.append(events.join(earlier, "event_key", "left_anti").select(*events.columns), batch_id)


def start_refresh(spark: SparkSession, store_files_dir: str, table_dir: str,
                  checkpoint_dir: str, schema, max_files: int = 1,
                  available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Stream stored documents (in arrival order) into the telemetry table."""
    use_utc(spark)
    table = telemetry_table(spark, table_dir)
    docs = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(store_files_dir))
    writer = (docs.writeStream
              .foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, table))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The refreshed table in the dedup columns."""
    return telemetry_table(spark, table_dir).read().select(*REFRESH_COLUMNS)
