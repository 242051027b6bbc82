"""Builders of small event tables for tests."""

from pyspark.sql import SparkSession

EVENT_SCHEMA = ("doc_id long, install_id string, session_id string, event string, "
                "event_ms long, user_key string, user_token string, schema_version string, "
                "value string")


def events_frame(spark: SparkSession, rows):
    """Rows of (doc_id, install, session, event, ms, key, token); other columns fixed."""
    full = [(d, i, s, e, ms, k, t, "0.10.0", None) for d, i, s, e, ms, k, t in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)
