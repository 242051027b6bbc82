"""Installs that were copied with the disk image of their machine.

Machines set up from one image report under one install id, which mixes their sessions, users
and log lines. Each gets an id of its own: the old one, a slash and its host name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import blank_to_null
from eventide.schema import document_ddl
from eventide.session import many_open_files, materialize, use_utc
from eventide.sources import store

FORMER = "former_install_id"
_FIELDS = f"{document_ddl()}, {FORMER} string"


def with_own_install(docs: DataFrame) -> DataFrame:
    """Add ``own_install_id``, the new id of a document whose install has several machines, else NULL.

    Machines are told apart by host name, in any letter case. Documents that name none keep
    their install.
    """
    install, machine = blank_to_null(F.col("json.installID")), F.lower(blank_to_null(F.col("beat.hostname")))
    cloned = (docs.select(install.alias("_install"), machine.alias("machine"))
              .where("_install is not null and machine is not null")
              .groupBy("_install").agg(F.min("machine").alias("first"), F.max("machine").alias("last"))
              .where("first < last").select("_install", F.lit(True).alias("_cloned")))
    own = F.when(F.col("_cloned"), F.concat("_install", F.lit("/"), machine))
    return (docs.withColumn("_install", install).join(cloned, "_install", "left")
            .select(*docs.columns, own.alias("own_install_id")))


def split_in_store(spark: SparkSession, store_dir: str) -> None:
    """Give the machines of cloned installs their own ids in a day-partitioned store.

    Only days with changed documents are written anew; these keep the old id as
    ``former_install_id``. Splitting again changes nothing.
    """
    docs = store.read_store(spark, store_dir, _FIELDS)
    changed = with_own_install(docs).where("own_install_id is not null")
    days = [r[0] for r in changed.select(store.PARTITION_COLUMN).distinct().collect()]
    if not days:
        return
    own = F.col("own_install_id")
    split = (with_own_install(docs).where(F.col(store.PARTITION_COLUMN).isin(days))
             .withColumn(FORMER, F.when(own.isNull(), F.col(FORMER)).otherwise(F.coalesce(FORMER, "json.installID")))
             .withColumn("json", F.col("json").withField("installID", F.coalesce(own, "json.installID")))
             .select(*docs.columns))
    rows = materialize(split, "split-installs")
    with many_open_files(spark):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(store.PARTITION_COLUMN).parquet(store_dir))


def split_cloned_installs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Split the cloned installs of a store and list its documents with old and new id."""
    use_utc(spark)
    split_in_store(spark, store_dir)
    return store.read_store(spark, store_dir, _FIELDS).select(
        "doc_id", store.PARTITION_COLUMN, "source", "byte_offset", F.col("beat.hostname").alias("hostname"),
        F.col("json.event").alias("event"), F.coalesce(FORMER, "json.installID").alias("old_install_id"),
        F.col("json.installID").alias("install_id"))
