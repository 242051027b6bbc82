"""The legacy cleaner: position dedup, session pairing on the id alone,
stop durations, session reassignment and the user-token report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import enrich, reports, sessions
from eventide.operators.dedup import dedup_documents_by_position
from eventide.operators.normalize import normalize_events
from eventide.operators.ordering import by_event_text
from eventide.session import materialize, new_work_dir, use_utc
from eventide.sources.csv import export_csv
from eventide.sources.tables import shipped_events

LEGACY_REPORT_COLUMNS = [c if c != "user_key" else "user_token"
                         for c in reports.REPORT_COLUMNS if c != "doc_id"] + ["doc_id"]
_NEEDED = ["doc_id", "event_time", "event_ms", "hostname", "install_id", "level", "event",
           "module", "session_id", "user_token", "session_duration", "duration", "solution_id",
           "exe", "key_time", "key", "distance", "button", "error_message"]


def legacy_report(docs: DataFrame) -> DataFrame:
    """The legacy cleaner over stored documents, as a report in no order."""
    rows = materialize(normalize_events(dedup_documents_by_position(docs)).select(*_NEEDED))
    pairs = materialize(sessions.latest_stops_global(rows), "legacy-sessions")
    stamped = enrich.stop_durations(rows, per_install=False)
    moved = enrich.reassign_sessions_legacy(stamped, pairs)
    filled = enrich.backfill_user_token(moved, pairs)
    report = reports.event_report(filled, identity="user_token").withColumnRenamed(
        "user_key", "user_token")
    return report.select(*LEGACY_REPORT_COLUMNS)


def legacy_event_report(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Legacy report of the store, written as headed CSV in event-text order."""
    use_utc(spark)
    report = by_event_text(materialize(legacy_report(shipped_events(spark, tables_dir)), "legacy-report")
                           .withColumn("event_time", F.col("utc_time"))).drop("event_time")
    export_csv(report, out_dir or new_work_dir(spark, "legacy-report-csv"))
    return report
