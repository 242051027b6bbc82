"""The current cleaner: from stored documents to telemetry, sessions and
installation profiles.

Order matters: sessions and profiles are computed from the deduplicated
events before any upgrade or assignment; the implied stops must see stored
session ids, and the user-key backfill must see the assigned ones.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedup import dedup_documents, with_event_key
from eventide.operators.enrich import best_session, session_user_keys
from eventide.operators.normalize import Mapping, normalize_events, upgrade_user_keys
from eventide.operators.ordering import by_event_time
from eventide.operators.profiles import installation_profiles
from eventide.operators.sessions import DEFAULT_BUCKET_MS, build_sessions
from eventide.schema import TELEMETRY_COLUMNS, default_mapping
from eventide.session import materialize, new_work_dir, use_utc
from eventide.sources import releases
from eventide.sources.tables import shipped_events

logger = logging.getLogger(__name__)

TELEMETRY_OUTPUT = TELEMETRY_COLUMNS + ["event_key"]


@dataclass
class CleanResult:
    """The three tables of one cleaner run."""
    telemetry: DataFrame
    sessions: DataFrame
    installations: DataFrame


def store_events(docs: DataFrame, mapping: Mapping | None = None) -> DataFrame:
    """Stored documents normalised to telemetry columns, with ``event_key``."""
    return with_event_key(normalize_events(docs, mapping))


def deduplicate(docs: DataFrame, mapping: Mapping | None = None) -> DataFrame:
    """Stored documents to deduplicated, normalised events with ``event_key``."""
    install = (mapping or default_mapping())["install_id"][0]
    return store_events(dedup_documents(docs, install), mapping)


def enrichment(events: DataFrame, sessions: DataFrame,
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Narrow per-event changes: ``doc_id -> assigned, session_key``.

    ``assigned`` is the covering session of an event without a session id;
    ``session_key`` the user key of the (stored or assigned) session of an
    event without a key. Only changed events get a row.
    """
    untagged = (events.where(F.col("session_id").isNull())
                .select("doc_id", "install_id", "event_ms",
                        F.col("user_key").isNull().alias("needs_key")))
    assigned = best_session(untagged, sessions, ["implied", "start_ms"], bucket_ms,
                            carry=["needs_key"])
    keys = session_user_keys(sessions)
    from_assigned = (assigned.where("needs_key")
                     .join(keys.withColumnRenamed("session_id", "assigned"),
                           ["install_id", "assigned"])
                     .select("doc_id", "session_key"))
    from_stored = (events.where(F.col("session_id").isNotNull() & F.col("user_key").isNull()
                                & F.col("install_id").isNotNull())
                   .select("doc_id", "install_id", "session_id")
                   .join(keys, ["install_id", "session_id"])
                   .select("doc_id", "session_key"))
    return (assigned.select("doc_id", "assigned")
            .join(from_assigned.unionByName(from_stored), "doc_id", "full"))


def apply_enrichment(events: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Fill NULL session ids and user keys from :func:`enrichment` output.

    ``changes`` is None for events that already hold its columns.
    """
    if changes is not None:
        events = events.join(changes, "doc_id", "left")
    return (events.withColumn("session_id", F.coalesce("session_id", "assigned"))
            .withColumn("user_key", F.coalesce("user_key", "session_key"))
            .drop("assigned", "session_key"))


def _written_sessions(deduped: DataFrame, bucket_ms: int, out_dir: str | None) -> DataFrame:
    spark = deduped.sparkSession
    path = f"{out_dir}/sessions" if out_dir else new_work_dir(spark, "sessions")
    built = build_sessions(deduped, bucket_ms)
    built.write.mode("overwrite").parquet(path)
    return spark.read.schema(built.schema).parquet(path)


def with_sessions(deduped: DataFrame, columns: list[str], bucket_ms: int = DEFAULT_BUCKET_MS,
                  out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The named telemetry columns of the enriched events, and their sessions.

    The sessions feed the assignment and the key lookup, so they are written once here,
    below ``out_dir`` or to a work folder.
    """
    sessions = _written_sessions(deduped, bucket_ms, out_dir)
    upgraded = upgrade_user_keys(deduped)
    enriched_events = apply_enrichment(upgraded, enrichment(upgraded, sessions, bucket_ms))
    return enriched_events.select(*columns), sessions


# What the session logic and the enrichment read.
SESSION_INPUT = ["doc_id", "install_id", "event", "event_ms", "session_id", "user_key", "value",
                 "schema_version"]

_ROW = "_row"


def _with_row_id(docs: DataFrame) -> DataFrame:
    """Add an id that no two documents share: ``doc_id``, or new numbers where that repeats or is missing."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if repeated.isEmpty():
        return docs.withColumn(_ROW, F.col("doc_id").cast("bigint"))
    return materialize(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")


def clean_documents(docs: DataFrame, columns: list[str], mapping: Mapping | None = None,
                    bucket_ms: int = DEFAULT_BUCKET_MS, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`with_sessions` for stored documents, copies included.

    Sessions need few fields, so these are read on their own first, and copies are told from
    them. The whole documents are moved once, to meet what was found, and never sorted, since
    they take many times the space of their files in memory. ``docs`` is read three times.
    """
    install = (mapping or default_mapping())["install_id"][0]
    docs = _with_row_id(docs)
    fields = [F.col(_ROW).alias(c) if c == "doc_id" else F.col(c) for c in SESSION_INPUT]
    narrow = materialize(normalize_events(dedup_documents(docs, install), mapping, also=[_ROW]).select(*fields))
    sessions = _written_sessions(narrow, bucket_ms, out_dir)
    changes = enrichment(upgrade_user_keys(narrow), sessions, bucket_ms)
    kept = narrow.select("doc_id").join(changes, "doc_id", "left").withColumnRenamed("doc_id", _ROW)
    found = ["assigned", "session_key"]
    events = normalize_events(docs.join(kept.hint("shuffle_hash"), _ROW), mapping, also=found)
    return apply_enrichment(upgrade_user_keys(with_event_key(events)), None).select(*columns), sessions


def clean_events(deduped: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                 out_dir: str | None = None) -> CleanResult:
    """The cleaner over deduplicated, normalised events (with ``event_key``), unordered.

    ``deduped`` feeds several branches; pass a materialised table.
    """
    telemetry, sessions = with_sessions(deduped, TELEMETRY_OUTPUT, bucket_ms, out_dir)
    return CleanResult(telemetry, sessions, installation_profiles(deduped))


def run_cleaner(spark: SparkSession, docs: DataFrame, out_dir: str | None = None,
                bucket_ms: int = DEFAULT_BUCKET_MS, mapping: Mapping | None = None) -> tuple[CleanResult, int]:
    """Clean ``docs``, write the three tables, and return them with the count of events.

    They replace the current tables below ``out_dir`` together, once all are complete (see
    :mod:`eventide.sources.releases`). They are written unsorted; the returned telemetry is
    ordered by event time.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "clean")
    run = releases.new_run(out_dir)
    events, sessions = clean_documents(docs, TELEMETRY_OUTPUT, mapping, bucket_ms, out_dir=run)
    # lines of one file are neighbours, which takes little space
    events.sortWithinPartitions("event_key").write.parquet(f"{run}/telemetry")
    telemetry = spark.read.schema(events.schema).parquet(f"{run}/telemetry")
    profiles = installation_profiles(telemetry)  # of fields that the steps above leave as they are
    profiles.write.parquet(f"{run}/installations")
    releases.release(spark, out_dir, run)
    installations = spark.read.schema(profiles.schema).parquet(f"{run}/installations")
    return CleanResult(by_event_time(telemetry), sessions, installations), telemetry.count()


def clean_telemetry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the store: one typed row per event with its session and user key.

    Replaces the current telemetry, sessions and installations below ``out_dir`` (or of a
    fresh work folder), logs the count of events and returns the telemetry, ordered by
    event time.
    """
    result, count = run_cleaner(spark, shipped_events(spark, tables_dir), out_dir)
    logger.info("%d cleaned events", count)
    return result.telemetry


def clean_mapped(spark: SparkSession, docs: DataFrame, mapping: Mapping, out_dir: str | None = None) -> DataFrame:
    """:func:`clean_telemetry` for documents that name, nest or type their fields otherwise."""
    result, count = run_cleaner(spark, docs, out_dir, mapping=mapping)
    logger.info("%d cleaned events", count)
    return result.telemetry


def deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, normalised store events with ``event_key`` (lazy)."""
    use_utc(spark)
    return deduplicate(shipped_events(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The named telemetry columns of the cleaned events; only needed ones are written on the way."""
    needed = list(dict.fromkeys(SESSION_INPUT + columns))
    return with_sessions(materialize(deduplicated(spark, tables_dir).select(*needed)), columns)[0]
