"""Continuous ingest of landed log files and feed records into the store.

Landed files arrive in an intake folder as Parquet files of log lines (whole
log files at a time) and of feed records. Each micro-batch is bounded by
``max_files`` per source and by the trigger interval. Byte offsets need the
lines of a file in order, which a streaming plan cannot window over, so the
batch logic runs in ``foreachBatch`` on a static DataFrame.

``foreachBatch`` runs at least once per batch. The store is a
:class:`~eventide.streaming.batches.BatchTable`, which takes every batch once and
merges small files; the checkpoint records which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.decode import STORE_ROW_COLUMNS, STORE_ROW_FIELDS, store_rows
from eventide.plans.ingest import FILE_ROW_COLUMNS, FILE_ROW_FIELDS, file_rows
from eventide.session import use_utc
from eventide.sources import logs
from eventide.streaming.batches import BatchTable

LOG_LINE_SCHEMA = ("line_id bigint, landed_ts timestamp, host_name string, file_path string, "
                   "line_no bigint, text string")
FEED_RECORD_SCHEMA = "record_id bigint, received_ts timestamp, peer string, message string"


def stream_inputs(spark: SparkSession, lines_dir: str, records_dir: str,
                  max_files: int = 1) -> DataFrame:
    """Landed lines and feed records as one stream, in the log-line layout."""
    lines = (spark.readStream.schema(LOG_LINE_SCHEMA).option("maxFilesPerTrigger", max_files)
             .parquet(lines_dir)
             .select(F.lit("log").alias("origin"), "line_id", "landed_ts", "host_name",
                     "file_path", "line_no", "text"))
    records = (spark.readStream.schema(FEED_RECORD_SCHEMA).option("maxFilesPerTrigger", max_files)
               .parquet(records_dir)
               .select(F.lit("tcp").alias("origin"), F.col("record_id").alias("line_id"),
                       F.col("received_ts").alias("landed_ts"),
                       F.lit(None).cast("string").alias("host_name"),
                       F.lit(None).cast("string").alias("file_path"),
                       F.lit(None).cast("bigint").alias("line_no"),
                       F.col("message").alias("text")))
    return lines.unionByName(records)


def batch_store_rows(batch: DataFrame) -> DataFrame:
    """Store rows of one micro-batch, as the batch ingest computes them."""
    lines = batch.where(F.col("origin") == "log").drop("origin")
    records = (batch.where(F.col("origin") == "tcp")
               .select(F.col("line_id").alias("record_id"), F.col("landed_ts").alias("received_ts"),
                       F.col("text").alias("message")))
    flow = logs.merge_inputs(logs.scan_log_lines(lines), logs.scan_feed_records(records))
    return store_rows(flow)


def ingest_table(spark: SparkSession, store_dir: str, fields: str = STORE_ROW_FIELDS) -> BatchTable:
    """The store that the streaming ingest writes, by ingest day."""
    return BatchTable(spark, store_dir, f"{fields}, ingest_date date", ["ingest_date"])


def write_batch(batch: DataFrame, batch_id: int, table: BatchTable) -> None:
    """Write one micro-batch of landed lines and records to the store."""
    use_utc(batch.sparkSession)
    table.append(batch_store_rows(batch), batch_id)


def start_store_ingest(spark: SparkSession, lines_dir: str, records_dir: str, store_dir: str,
                       checkpoint_dir: str, max_files: int = 1, available_now: bool = False,
                       interval: str = "5 seconds") -> StreamingQuery:
    """Start the continuous ingest; ``available_now`` drains the intake and stops."""
    use_utc(spark)
    table = ingest_table(spark, store_dir)
    writer = (stream_inputs(spark, lines_dir, records_dir, max_files).writeStream
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()


def read_ingested(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store written by the streaming ingest, in the batch ingest's columns."""
    return ingest_table(spark, store_dir).read().select(*STORE_ROW_COLUMNS)


def drain(spark: SparkSession, lines_dir: str, records_dir: str, store_dir: str,
          checkpoint_dir: str, max_files: int = 1) -> None:
    """Process everything landed so far, in bounded micro-batches, then stop."""
    query = start_store_ingest(spark, lines_dir, records_dir, store_dir, checkpoint_dir,
                               max_files=max_files, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_file_ingest(spark: SparkSession, log_dir: str, store_dir: str, checkpoint_dir: str,
                      max_files: int = 100, available_now: bool = False,
                      interval: str = "5 seconds") -> StreamingQuery:
    """:func:`eventide.plans.ingest.ingest_log_files` for files as they land."""
    use_utc(spark)
    lines = (spark.readStream.schema(logs.LOG_FILE_FIELDS).options(**logs.LOG_FILE_OPTIONS)
             .option("maxFilesPerTrigger", max_files).text(log_dir))

    table = ingest_table(spark, store_dir, FILE_ROW_FIELDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        use_utc(batch.sparkSession)
        table.append(file_rows(batch), batch_id)

    writer = logs.with_file_position(lines).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_ingested_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store written by :func:`start_file_ingest`."""
    return ingest_table(spark, store_dir, FILE_ROW_FIELDS).read().select(*FILE_ROW_COLUMNS)
