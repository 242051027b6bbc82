"""Jobs for single cleaner steps over the store's documents.

Each job reads ``shipped_events`` from ``tables_dir`` and returns the step's
result; jobs with several branches over the deduplicated events materialise
those events once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import functions as X
from eventide.operators import enrich, layout, normalize, profiles, sessions
from eventide.operators.dedup import dedup_documents_by_position
from eventide.operators.dedup import count_events as _count_events
from eventide.operators.ordering import with_position
from eventide.plans.cleaning import deduplicated
from eventide.schema import SESSION_START, SESSION_STOP
from eventide.session import materialize, new_work_dir, use_utc
from eventide.sources.tables import shipped_events

DEDUP_COLUMNS = ["doc_id", "ingest_ts", "source", "byte_offset", "install_id", "event",
                 "event_ms"]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return shipped_events(spark, tables_dir)


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_events(_docs(spark, tables_dir))


def _position_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_events(dedup_documents_by_position(_docs(spark, tables_dir)))


# Per-document scalar steps.

def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in the flat, typed telemetry schema."""
    return _normalized(spark, tables_dir)


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared integer fields (button, distance, keyTime) as bigint."""
    return normalize.conform_types(_docs(spark, tables_dir))


# What a typed extract of the stored texts holds.
EXTRACT_TYPES = (
    *normalize.DECLARED_INTEGERS,
    ("cores", "json.data.cores", "bigint"),
    ("memory", "json.data.memory", "bigint"),
    ("scale", "json.data.scale", "double"),
    ("is_error", "json.data.error.isError", "boolean"),
    ("event_time", "json.timestamp", "timestamp"),
)


def apply_declared_schema(spark: SparkSession, tables_dir: str,
                          declared: Sequence[normalize.Declared] = EXTRACT_TYPES) -> DataFrame:
    """Every document's declared columns by type, with the names of those that don't fit."""
    return normalize.conform_and_check(_docs(spark, tables_dir), declared)


def event_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dedup identity of every document."""
    ev = _normalized(spark, tables_dir)
    return ev.select("doc_id",
                     X.is_positioned("source", "byte_offset", "install_id").alias("positioned"),
                     X.event_key("source", "byte_offset", "install_id", "doc_id").alias("event_key"))


def modifier_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three modifier keys of each document, comma-joined."""
    return _docs(spark, tables_dir).select(
        "doc_id", X.modifier_keys(layout.leaf("json.data.modifierKeys")).alias("modifier_keys"))


def schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema version of each document from shipper and declared versions."""
    return _docs(spark, tables_dir).select(
        "doc_id", X.schema_version(layout.leaf("beat.version"), layout.leaf("json.version"))
        .alias("schema_version"))


def epoch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time text of each document as epoch milliseconds."""
    return _docs(spark, tables_dir).select(
        "doc_id", X.epoch_time(layout.leaf("json.timestamp")).alias("event_ms"))


def local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each document in the reporting zone, UTC-8."""
    return _docs(spark, tables_dir).select(
        "doc_id", X.local_time(X.epoch_time(layout.leaf("json.timestamp"))).alias("local_time"))


def day_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest day and its store partition label for each document."""
    return _docs(spark, tables_dir).select(
        "doc_id", X.utc_date("ingest_ts").alias("ingest_date"),
        X.day_label("ingest_ts").alias("day_label"))


def version_below(spark: SparkSession, tables_dir: str, bound: str = "0.3.0") -> DataFrame:
    """Is each document's schema version below ``bound``, in text and natural order?"""
    v = X.schema_version(layout.leaf("beat.version"), layout.leaf("json.version"))
    return (_docs(spark, tables_dir).select("doc_id", v.alias("schema_version"))
            .select("doc_id", "schema_version",
                    X.version_below("schema_version", bound, "text").alias("below_text"),
                    X.version_below("schema_version", bound, "natural").alias("below_natural")))


def upgrade_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User keys after bringing old session markers up to date."""
    return (normalize.upgrade_user_keys(_normalized(spark, tables_dir))
            .select("doc_id", "event", "schema_version", "user_key"))


def filter_events(spark: SparkSession, tables_dir: str,
                  names: tuple[str, ...] = ("SessionStart", "SessionStop", "Start"),
                  exclude: bool = False) -> DataFrame:
    """Documents kept (or excluded) by exact event name."""
    docs = _docs(spark, tables_dir).select("doc_id", layout.leaf("json.event").alias("event"))
    return normalize.filter_events(docs, list(names), exclude)


# Dedup and ordering.

def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: re-uploaded copies collapse, unpositioned rows stay."""
    return deduplicated(spark, tables_dir).select(*DEDUP_COLUMNS)


def dedup_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy dedup on (source, byte_offset, install_id), NULLs equal."""
    return _position_deduplicated(spark, tables_dir).select(*DEDUP_COLUMNS)


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events survive dedup."""
    return _count_events(deduplicated(spark, tables_dir).select("doc_id"))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated events in numeric time order with their 1-based position."""
    ev = deduplicated(spark, tables_dir).select("doc_id", "event_ms")
    return with_position(ev, [F.col("event_ms").asc_nulls_first(), F.col("doc_id").asc()]) \
        .select("pos", "doc_id", "event_ms")


def sort_by_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy order of position-deduplicated events by raw time text."""
    ev = _position_deduplicated(spark, tables_dir).select("doc_id", "event_time")
    return with_position(ev, [F.col("event_time").asc_nulls_first(), F.col("doc_id").asc()]) \
        .select("pos", "doc_id", "event_time")


# Sessions.

def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(deduplicated(spark, tables_dir).select(
        "doc_id", "install_id", "event", "event_ms", "session_id", "user_key", "user_token",
        "schema_version", "value"))


def pair_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit sessions: starts paired with stops of the same install and id."""
    return sessions.pair_sessions(deduplicated(spark, tables_dir))


def pair_sessions_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy explicit sessions paired on the session id alone."""
    return sessions.pair_sessions_global(_position_deduplicated(spark, tables_dir))


def unclosed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts that no stop closes."""
    return sessions.unclosed_sessions(deduplicated(spark, tables_dir))


def next_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First application restart after each unclosed start."""
    return sessions.next_restart(_timeline(spark, tables_dir))


def implied_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions closed at the last untagged activity before a restart."""
    return sessions.implied_sessions(_timeline(spark, tables_dir))


def build_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sessions: explicit and implied."""
    ev = deduplicated(spark, tables_dir).select("install_id", "event", "event_ms", "session_id", "user_key")
    return sessions.build_sessions(materialize(ev))


def elapsed_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact and rounded seconds of each explicit session."""
    return sessions.pair_sessions(deduplicated(spark, tables_dir)).select(
        "install_id", "session_id", "start_ms", "stop_ms",
        X.elapsed_seconds("start_ms", "stop_ms").alias("seconds"),
        X.elapsed_seconds("start_ms", "stop_ms", rounded=True).alias("rounded"))


def inverted_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit sessions whose stop precedes their start (clock changes)."""
    return sessions.pair_sessions(deduplicated(spark, tables_dir)).where(
        F.col("stop_ms") < F.col("start_ms"))


def orphan_session_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session stops without any start of that session on their install."""
    ev = _timeline(spark, tables_dir)
    keyed = F.col("install_id").isNotNull() & F.col("session_id").isNotNull()
    stops = ev.where(keyed & (F.col("event") == SESSION_STOP))
    starts = ev.where(keyed & (F.col("event") == SESSION_START)).select(
        "install_id", "session_id").distinct()
    return (stops.join(starts, ["install_id", "session_id"], "left_anti")
            .select("doc_id", "install_id", "session_id", "event_ms"))


# Enrichment.

def assign_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session of every event: stored, or the covering session when untagged."""
    ev = _timeline(spark, tables_dir)
    return (enrich.assign_sessions(ev, materialize(sessions.build_sessions(ev), "sessions"))
            .select("doc_id", "install_id", "event_ms", "session_id"))


def multi_session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged events inside more than one session, with the chosen one."""
    ev = _timeline(spark, tables_dir)
    untagged = ev.where(F.col("session_id").isNull())
    best = enrich.best_session(untagged, materialize(sessions.build_sessions(ev), "sessions"),
                               ["implied", "start_ms"], count=True)
    return (best.where(F.col("covering") > 1)
            .join(untagged.select("doc_id", "event_ms"), "doc_id")
            .select("doc_id", "install_id", "event_ms",
                    F.col("covering").alias("sessions"), F.col("assigned").alias("chosen")))


def backfill_user_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User key of every event after upgrade, assignment and backfill."""
    ev = _timeline(spark, tables_dir)
    built = materialize(sessions.build_sessions(ev), "sessions")
    assigned = enrich.assign_sessions(normalize.upgrade_user_keys(ev), built)
    return enrich.backfill_user_key(assigned, built).select("doc_id", "session_id", "user_key")


def _legacy_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(_position_deduplicated(spark, tables_dir).select(
        "doc_id", "install_id", "event", "event_ms", "event_time", "session_id", "user_token"))


def reassign_sessions_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy assignment: non-boundary events take their covering session."""
    ev = _legacy_timeline(spark, tables_dir)
    return (enrich.reassign_sessions_legacy(ev, materialize(sessions.latest_stops_global(ev), "legacy-sessions"))
            .select("doc_id", "session_id"))


def backfill_user_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy: user token of every event from its session id."""
    ev = _legacy_timeline(spark, tables_dir)
    pairs = materialize(sessions.latest_stops_global(ev), "legacy-sessions")
    moved = enrich.reassign_sessions_legacy(ev, pairs)
    return enrich.backfill_user_token(moved, pairs).select("doc_id", "session_id", "user_token")


def stop_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole seconds since the session's earliest start, on each stop."""
    ev = _timeline(spark, tables_dir)
    return enrich.stop_durations(ev).select("doc_id", "session_duration")


# Profiles.

def installation_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest versions and hardware values per install, text order."""
    return profiles.installation_profiles(deduplicated(spark, tables_dir))


def installation_profiles_natural(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest versions and hardware values per install, natural order."""
    return profiles.installation_profiles(deduplicated(spark, tables_dir), order="natural")


def installation_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles plus each install's latest profile event."""
    return profiles.installation_snapshots(deduplicated(spark, tables_dir))


# Quarantine.

def bad_timestamp_quarantine(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Deduplicated events whose time is missing or unreadable, set apart.

    Writes them to their own table (``out_dir`` or a fresh work folder) and
    returns that table.
    """
    ev = deduplicated(spark, tables_dir).where(F.col("event_ms").isNull())
    quarantined = ev.select(
        "doc_id", "install_id", "event", "event_time",
        F.when(F.col("event_time").isNull(), F.lit("missing")).otherwise(F.lit("unparseable"))
        .alias("reason"))
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    quarantined.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
