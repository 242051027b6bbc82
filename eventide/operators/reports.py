"""Readable event reports and grouped statistics over cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import (descending_text_key, local_time, utc_date_of_ms,
                                version_sort_key)

REPORT_COLUMNS = ["doc_id", "utc_time", "local_time", "hostname", "install_id", "level",
                  "event", "module", "session_id", "user_key", "session_duration", "duration",
                  "solution_id", "exe", "key_time", "key", "distance", "button", "error"]

# The telemetry columns that the report shows.
REPORT_INPUT = ["doc_id", "event_time", "event_ms", "error_message"] + [
    c for c in REPORT_COLUMNS if c not in ("doc_id", "utc_time", "local_time", "error")]


def event_report(events: DataFrame, identity: str = "user_key") -> DataFrame:
    """One readable row per event, 18 columns plus ``doc_id``.

    ``identity`` names the user column shown: ``user_key`` (current) or
    ``user_token`` (legacy).
    """
    cols = []
    for c in REPORT_COLUMNS:
        if c == "utc_time":
            cols.append(F.col("event_time").alias("utc_time"))
        elif c == "local_time":
            cols.append(local_time("event_ms").alias("local_time"))
        elif c == "error":
            cols.append(F.col("error_message").alias("error"))
        elif c == "user_key":
            cols.append(F.col(identity))
        else:
            cols.append(F.col(c))
    return events.select(*cols)


def _distinct_pair(a: str, b: str):
    return F.countDistinct(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                                  F.struct(a, b)))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC event day and event name: events and distinct installs."""
    return (events.where(F.col("event_ms").isNotNull())
            .groupBy(utc_date_of_ms("event_ms").alias("day"), "event")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("install_id").alias("installs")))


def install_last_seen(events: DataFrame) -> DataFrame:
    """Per install: events, last event and ingest time, latest machine and version."""
    latest = F.max(F.struct("event_ms", "doc_id", "hostname", "schema_version"))
    return (events.where(F.col("install_id").isNotNull())
            .groupBy("install_id")
            .agg(F.count(F.lit(1)).alias("events"), F.max("event_ms").alias("last_ms"),
                 F.max("ingest_ts").alias("last_ingest_ts"), latest.alias("latest"),
                 F.countDistinct("hostname").alias("hostnames"))
            .select("install_id", "events", "last_ms", "last_ingest_ts",
                    F.col("latest.hostname").alias("hostname"),
                    F.col("latest.schema_version").alias("schema_version"), "hostnames"))


# Upload lag buckets: (name, lower bound in ms), each lower bound inclusive.
LAG_BUCKETS = [("under_1m", 0), ("1m_1h", 60_000), ("1h_1d", 3_600_000),
               ("1d_7d", 86_400_000), ("7d_plus", 604_800_000)]


def late_arrivals(events: DataFrame) -> DataFrame:
    """How long after their event time events reached the store, in buckets."""
    lag = F.unix_millis("ingest_ts") - F.col("event_ms")
    bucket = F.when(lag < 0, F.lit("negative"))
    for (name, _), (_, upper) in zip(LAG_BUCKETS, LAG_BUCKETS[1:]):
        bucket = bucket.when(lag < F.lit(upper), F.lit(name))
    bucket = bucket.otherwise(F.lit(LAG_BUCKETS[-1][0]))
    return (events.where(F.col("event_ms").isNotNull())
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("install_id").alias("installs")))


def version_adoption(events: DataFrame) -> DataFrame:
    """Per month and app version: installs whose highest version that month it is."""
    ok = ((F.col("event") == "version") & F.col("install_id").isNotNull()
          & F.col("event_ms").isNotNull() & version_sort_key("ver_app").isNotNull())
    month = F.trunc(utc_date_of_ms("event_ms"), "month")
    best = F.min(F.struct(descending_text_key(version_sort_key("ver_app")).alias("k"),
                          F.col("ver_app").alias("v")))
    return (events.where(ok).groupBy("install_id", month.alias("month"))
            .agg(best.alias("best"))
            .groupBy("month", F.col("best.v").alias("ver_app"))
            .agg(F.count(F.lit(1)).alias("installs")))


def hardware_mix(installations: DataFrame) -> DataFrame:
    """Installations per (OS edition, core count) of their profiles."""
    return installations.groupBy("os_edition", "cores").agg(F.count(F.lit(1)).alias("installs"))


def install_session_summary(sessions: DataFrame) -> DataFrame:
    """Per install: sessions, implied sessions, session time and users."""
    return (sessions.groupBy("install_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("implied"), F.lit(1))).alias("implied_sessions"),
                 F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("session_seconds"),
                 F.countDistinct("user_key").alias("users")))


def daily_session_stats(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: counts, installs, users and durations."""
    return (sessions.where(F.col("start_ms").isNotNull())
            .groupBy(utc_date_of_ms("start_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("implied"), F.lit(1))).alias("implied_sessions"),
                 F.countDistinct("install_id").alias("installs"),
                 F.countDistinct("user_key").alias("users"),
                 F.sum("duration_s").alias("total_seconds"),
                 F.avg("duration_s").alias("mean_seconds")))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC start day: session count and approximate p50, p90, p99 durations.

    ``percentile_approx`` returns observed values whose rank error is at most
    1/accuracy of the day's sessions.
    """
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (sessions.where(F.col("start_ms").isNotNull() & F.col("duration_s").isNotNull())
            .groupBy(utc_date_of_ms("start_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("day", "sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_distinct(events: DataFrame, column: str, name: str,
                          rsd: float = 0.01) -> DataFrame:
    """Per UTC event day, the approximate number of distinct ``column`` values.

    HyperLogLog++ with relative standard deviation ``rsd``; sketches merge
    map-side, so a day's rows are never gathered.
    """
    return (events.where(F.col(column).isNotNull() & F.col("event_ms").isNotNull())
            .groupBy(utc_date_of_ms("event_ms").alias("day"))
            .agg(F.approx_count_distinct(column, rsd).cast("double").alias(name)))


def events_per_session(telemetry: DataFrame) -> DataFrame:
    """Per (install, session): events, distinct event names and time span."""
    return (telemetry.where(F.col("install_id").isNotNull() & F.col("session_id").isNotNull())
            .groupBy("install_id", "session_id")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("event").alias("event_names"),
                 F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")))


def user_key_activity(telemetry: DataFrame) -> DataFrame:
    """Per user key: events, sessions, installs, first and last activity."""
    return (telemetry.where(F.col("user_key").isNotNull())
            .groupBy("user_key")
            .agg(F.count(F.lit(1)).alias("events"),
                 _distinct_pair("install_id", "session_id").alias("sessions"),
                 F.countDistinct("install_id").alias("installs"),
                 F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")))


def solution_usage(telemetry: DataFrame) -> DataFrame:
    """Per assistive solution: events, installs, users and sessions."""
    return (telemetry.where(F.col("solution_id").isNotNull())
            .groupBy("solution_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("install_id").alias("installs"),
                 F.countDistinct("user_key").alias("users"),
                 _distinct_pair("install_id", "session_id").alias("sessions")))


ERROR_COLUMNS = ["doc_id", "install_id", "hostname", "event_ms", "session_id", "user_key",
                 "error_code", "error_errno", "error_syscall", "error_message", "error_path"]


def error_events(telemetry: DataFrame) -> DataFrame:
    """Application errors with the session and user they happened in."""
    return telemetry.where(F.col("event") == "error").select(*ERROR_COLUMNS)
