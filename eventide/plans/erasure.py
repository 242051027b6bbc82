"""Erasing users from the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import blank_to_null, event_key, utc_date
from eventide.plans.cleaning import enriched
from eventide.session import materialize, new_work_dir, use_utc
from eventide.sources import store
from eventide.sources.tables import shipped_events


def erase_from_store(spark: SparkSession, store_dir: str, user_keys: list[str], events: DataFrame) -> None:
    """Remove all documents of the users from a day-partitioned store.

    ``events`` are the cleaned events with ``event_key`` and ``user_key``; they show which
    untagged events and re-uploaded copies belong to a user. Only days that lose documents
    are written anew. Erasing the same users again changes nothing.
    """
    docs = store.read_store(spark, store_dir)
    own = events.where(F.col("user_key").isin(user_keys)).select("event_key").distinct()
    keyed = docs.withColumn("event_key", event_key(
        blank_to_null("source"), F.col("byte_offset"), blank_to_null(F.col("json.installID")), F.col("doc_id")))
    named = (F.coalesce(F.col("json.data.userKey").isin(user_keys), F.lit(False))
             | F.coalesce(F.col("json.data.value").isin(user_keys), F.lit(False)))
    erased = materialize(keyed.join(own, "event_key", "left_semi").select("doc_id", store.PARTITION_COLUMN)
                         .union(keyed.where(named).select("doc_id", store.PARTITION_COLUMN)), "erased")
    days = [r[0] for r in erased.select(store.PARTITION_COLUMN).distinct().collect()]
    if not days:
        return
    left = materialize(docs.where(F.col(store.PARTITION_COLUMN).isin(days))
                       .join(erased.select("doc_id"), "doc_id", "left_anti").select(*docs.columns), "kept-documents")
    (left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(store.PARTITION_COLUMN).parquet(store_dir))
    filled = {r[0] for r in left.select(store.PARTITION_COLUMN).distinct().collect()}
    for day in set(days) - filled:  # a day without any document left keeps an empty file
        (left.limit(0).drop(store.PARTITION_COLUMN).write.mode("overwrite")
         .parquet(f"{store_dir}/{store.PARTITION_COLUMN}={day.isoformat()}"))


def erase_users(spark: SparkSession, tables_dir: str, user_keys: list[str] | None = None,
                store_dir: str | None = None) -> DataFrame:
    """Write the stored documents by day, erase users from them and list what remains.

    Without ``user_keys``, the first user in text order is erased.
    """
    use_utc(spark)
    store_dir = store_dir or new_work_dir(spark, "erase-store")
    store.write_daily(shipped_events(spark, tables_dir).withColumn(
        store.PARTITION_COLUMN, utc_date("ingest_ts")), store_dir, mode="overwrite")
    events = materialize(enriched(spark, tables_dir, ["event_key", "user_key"]).where("user_key is not null"))
    if user_keys is None:
        first = events.agg(F.min("user_key")).first()[0]
        user_keys = [] if first is None else [first]
    erase_from_store(spark, store_dir, user_keys, events)
    return store.read_store(spark, store_dir).select(
        "doc_id", store.PARTITION_COLUMN, "source", "byte_offset", F.col("json.installID").alias("install_id"),
        F.col("json.event").alias("event"))
