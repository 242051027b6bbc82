"""Reporting jobs over the cleaned tables of the store.

Jobs over the enriched telemetry run the cleaner without writing its tables;
jobs over deduplicated events or sessions only run the steps they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import blank_to_null, utc_date
from eventide.operators import reports, stability
from eventide.operators.dedup import copy_rank
from eventide.operators.ordering import by_event_time
from eventide.operators.profiles import installation_profiles
from eventide.operators.sessions import build_sessions
from eventide.plans.cleaning import deduplicated, enriched
from eventide.session import materialize, new_work_dir
from eventide.sources.csv import export_csv
from eventide.sources.tables import shipped_events


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sessions(_session_events(spark, tables_dir))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day and event name: events and installs."""
    return reports.daily_event_counts(deduplicated(spark, tables_dir))


def install_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per install: last seen, from which machine, with which schema version."""
    return reports.install_last_seen(deduplicated(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lag of deduplicated events in fixed buckets."""
    return reports.late_arrivals(deduplicated(spark, tables_dir))


def version_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and app version: installs whose highest version it was."""
    return reports.version_adoption(deduplicated(spark, tables_dir))


def hardware_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installations by OS edition and core count."""
    return reports.hardware_mix(installation_profiles(deduplicated(spark, tables_dir)))


def approx_daily_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active installs per UTC event day."""
    return reports.approx_daily_distinct(deduplicated(spark, tables_dir), "install_id",
                                         "installs_est")


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct user keys per UTC event day, after enrichment."""
    return reports.approx_daily_distinct(enriched(
        spark, tables_dir, ["user_key", "event_ms"]), "user_key", "users_est")


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 session duration per UTC start day."""
    return reports.session_duration_quantiles(_sessions(spark, tables_dir))


def install_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per install: sessions, implied sessions, session time and users."""
    return reports.install_session_summary(_sessions(spark, tables_dir))


def daily_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC start day: sessions, implied, installs, users, durations."""
    return reports.daily_session_stats(_sessions(spark, tables_dir))


def events_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session of the cleaned events: events, names and time span."""
    return reports.events_per_session(enriched(
        spark, tables_dir, ["install_id", "session_id", "event", "event_ms"]))


def user_key_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user key: events, sessions, installs and activity span."""
    return reports.user_key_activity(enriched(
        spark, tables_dir, ["user_key", "install_id", "session_id", "event_ms"]))


def solution_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assistive solution: events, installs, users and sessions."""
    return reports.solution_usage(enriched(
        spark, tables_dir, ["solution_id", "install_id", "user_key", "session_id"]))


def error_events_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application errors with their session and user."""
    return reports.error_events(enriched(
        spark, tables_dir, ["event", *reports.ERROR_COLUMNS]))


def current_event_report(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The readable report of every cleaned event, also written as headed CSV (gzip)."""
    events = enriched(spark, tables_dir, reports.REPORT_INPUT)
    events = by_event_time(materialize(events, "report-events"))
    ordered = reports.event_report(events)
    export_csv(ordered, out_dir or new_work_dir(spark, "current-report-csv"), compression="gzip")
    return ordered


def replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: documents, those kept by dedup, dropped copies and files replayed."""
    docs = shipped_events(spark, tables_dir)
    ranked = copy_rank(docs.select("doc_id", "ingest_ts", blank_to_null(F.col("source")).alias("source"),
                                   "byte_offset",
                                   blank_to_null(F.col("json.installID")).alias("install_id")))
    dropped = F.col("_copy_rank") > 1
    return (ranked.groupBy(utc_date("ingest_ts").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count(F.when(~dropped, F.lit(1))).alias("kept"),
                 F.count(F.when(dropped, F.lit(1))).alias("dropped"),
                 F.countDistinct(F.when(dropped, F.col("source"))).alias("files_replayed")))


def _session_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(deduplicated(spark, tables_dir).select(
        "install_id", "event", "event_ms", "session_id", "user_key"))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per install, the idle time between sessions: a machine left on has gaps without restart."""
    events = _session_events(spark, tables_dir)
    return stability.session_gaps(events, materialize(build_sessions(events), "sessions"))


def restart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per install and day, application restarts for each hour of sessions."""
    events = _session_events(spark, tables_dir)
    return stability.restart_rate(events, materialize(build_sessions(events), "sessions"))


def errors_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per running application version, how often errors occur and on how many installs."""
    return stability.errors_by_version(deduplicated(spark, tables_dir))


def setting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and setting, each value in turn and how long it held."""
    events = enriched(spark, tables_dir, ["doc_id", "user_key", "solution_id", "name", "event_ms"]).where(
        "user_key is not null and solution_id is not null and name is not null and event_ms is not null")
    # the events hold the first element of a list only, the documents the whole of it
    values = shipped_events(spark, tables_dir).select("doc_id", blank_to_null(F.col("json.data.value")).alias("value"))
    return stability.setting_history(materialize(events.join(values, "doc_id"), "setting-changes"))
