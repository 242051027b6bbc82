"""Rebuilding user sessions from marker events.

A session is opened by ``SessionStart`` and closed by ``SessionStop``, both
carrying the session id. When the machine shuts down, the stop never comes;
the next application ``Start`` on that install proves that the session died,
and its last untagged activity before that restart becomes an implied stop.

The inputs are deduplicated, normalised events. Every lookup "first restart
after t" or "last untagged activity before t" is an as-of lookup within one
install. Installs are heavily skewed (one cloned disk image may send a third
of all rows), so no step partitions by install alone: events are cut into
time buckets of ``bucket_ms`` and the windows run per (install, bucket); a
small per-bucket summary, one row per install and bucket, carries the lookup
across bucket borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.schema import RESTART, SESSION_START, SESSION_STOP

DEFAULT_BUCKET_MS = 3_600_000


def bucket_of(ms_col, bucket_ms: int = DEFAULT_BUCKET_MS):
    """Time bucket number of epoch milliseconds."""
    ms = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return F.floor(ms / F.lit(bucket_ms)).cast("bigint")


def _marked(events: DataFrame, name: str, time_alias: str, key_col: str = "user_key",
            per_install: bool = True) -> DataFrame:
    cond = (F.col("event") == F.lit(name)) & F.col("session_id").isNotNull()
    if per_install:
        cond = cond & F.col("install_id").isNotNull()
    cols = ["install_id", "session_id", F.col("event_ms").alias(time_alias)]
    if key_col:
        cols.append(key_col)
    return events.where(cond).select(*cols)


def pair_sessions(events: DataFrame) -> DataFrame:
    """Explicit sessions: every start paired with every stop of its session.

    Starts and stops join on (install_id, session_id). The user key comes from
    the start. Order is not checked, so a stop before its start gives a
    negative duration; m starts and n stops give m x n rows.
    """
    starts = _marked(events, SESSION_START, "start_ms")
    stops = _marked(events, SESSION_STOP, "stop_ms", key_col=None)
    return (starts.join(stops, ["install_id", "session_id"])
            .select("install_id", "session_id", "start_ms", "user_key", "stop_ms",
                    ((F.col("stop_ms") - F.col("start_ms")) / F.lit(1000.0)).alias("duration_s"),
                    F.lit(False).alias("implied")))


def pair_sessions_global(events: DataFrame) -> DataFrame:
    """Legacy pairing on the session id alone; a stop may come from another install.

    Install, start time and user token come from the start.
    """
    starts = (events.where((F.col("event") == SESSION_START) & F.col("session_id").isNotNull())
              .select("install_id", "session_id", F.col("event_ms").alias("start_ms"), "user_token"))
    stops = (events.where((F.col("event") == SESSION_STOP) & F.col("session_id").isNotNull())
             .select("session_id", F.col("event_ms").alias("stop_ms")))
    return (starts.join(stops, "session_id")
            .select("install_id", "session_id", "start_ms", "user_token", "stop_ms"))


def latest_stops_global(events: DataFrame) -> DataFrame:
    """Legacy session starts with the latest stop of their session id, one row per start.

    Covers the same times as all pairs of :func:`pair_sessions_global`, whose number grows
    with the square of the installs that reuse an id. Starts without any stop give no row.
    """
    starts = (events.where((F.col("event") == SESSION_START) & F.col("session_id").isNotNull())
              .select("install_id", "session_id", F.col("event_ms").alias("start_ms"), "user_token"))
    stops = (events.where((F.col("event") == SESSION_STOP) & F.col("session_id").isNotNull())
             .groupBy("session_id").agg(F.max("event_ms").alias("stop_ms")))
    return (starts.join(stops, "session_id")
            .select("install_id", "session_id", "start_ms", "user_token", "stop_ms"))


def unclosed_sessions(events: DataFrame) -> DataFrame:
    """Session starts that no stop closes.

    One row per (install_id, session_id) that has a timed start and no stop.
    ``start_ms`` is the earliest start; ``user_key`` that start's key (the
    lowest non-NULL key when several starts share that time).
    """
    starts = (_marked(events, SESSION_START, "start_ms")
              .where(F.col("start_ms").isNotNull())
              .groupBy("install_id", "session_id")
              .agg(F.min(F.struct(F.col("start_ms"), F.col("user_key").isNull().alias("k_null"),
                                  F.col("user_key"))).alias("first")))
    stopped = _marked(events, SESSION_STOP, "stop_ms", key_col=None).select(
        "install_id", "session_id").distinct()
    return (starts.join(stopped, ["install_id", "session_id"], "left_anti")
            .select("install_id", "session_id", F.col("first.start_ms").alias("start_ms"),
                    F.col("first.user_key").alias("user_key")))


def _restart_scan(events: DataFrame, unclosed: DataFrame, bucket_ms: int):
    """As-of lookups around restarts, per (install, time bucket).

    Returns (unclosed starts with ``restart_ms``, restarts with ``prev_free``):
    ``restart_ms`` is the first ``Start`` strictly after the session start;
    ``prev_free`` is the last event without a session id strictly before the
    restart.
    """
    timed = events.where(F.col("install_id").isNotNull() & F.col("event_ms").isNotNull())
    marks = (timed.select(
        "install_id", F.col("event_ms").alias("t"),
        (F.col("event") == F.lit(RESTART)).alias("is_restart"),
        F.col("session_id").isNull().alias("is_free"),
        F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("string").alias("user_key"),
        F.lit(False).alias("is_unclosed"))
        .where(F.col("is_restart") | F.col("is_free")))
    opened = unclosed.select(
        "install_id", F.col("start_ms").alias("t"), F.lit(False).alias("is_restart"),
        F.lit(False).alias("is_free"), "session_id", "user_key", F.lit(True).alias("is_unclosed"))
    points = marks.unionByName(opened).withColumn("bucket", bucket_of("t", bucket_ms))

    in_bucket = Window.partitionBy("install_id", "bucket")
    later = in_bucket.orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, -1)
    earlier = in_bucket.orderBy(F.col("t").asc()).rangeBetween(Window.unboundedPreceding, -1)
    restart_t = F.when(F.col("is_restart"), F.col("t"))
    free_t = F.when(F.col("is_free"), F.col("t"))
    scanned = (points
               .withColumn("next_restart_in", F.min(restart_t).over(later))
               .withColumn("prev_free_in", F.max(free_t).over(earlier)))

    per_install = Window.partitionBy("install_id")
    # Grouped from the windowed rows, which are already clustered by
    # (install, bucket), so the summary needs no shuffle of its own.
    summary = (scanned.groupBy("install_id", "bucket")
               .agg(F.min(restart_t).alias("first_restart"), F.max(free_t).alias("last_free"))
               .withColumn("next_restart_after", F.min("first_restart").over(
                   per_install.orderBy(F.col("bucket").desc())
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("prev_free_before", F.max("last_free").over(
                   per_install.orderBy(F.col("bucket").asc())
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select("install_id", "bucket", "next_restart_after", "prev_free_before"))

    with_summary = scanned.join(summary, ["install_id", "bucket"])
    opened_out = (with_summary.where(F.col("is_unclosed"))
                  .select("install_id", "session_id", F.col("t").alias("start_ms"), "user_key",
                          F.least("next_restart_in", "next_restart_after").alias("restart_ms")))
    restarts_out = (with_summary.where(F.col("is_restart"))
                    .select("install_id", F.col("t").alias("restart_ms"),
                            F.greatest("prev_free_in", "prev_free_before").alias("prev_free"))
                    .dropDuplicates(["install_id", "restart_ms"]))
    return opened_out, restarts_out


def next_restart(events: DataFrame, unclosed: DataFrame | None = None,
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For each unclosed start, the first ``Start`` on its install strictly after it.

    A restart at the very millisecond of the start does not count. Starts
    without a later restart give no row.
    """
    unclosed = unclosed_sessions(events) if unclosed is None else unclosed
    opened, _ = _restart_scan(events, unclosed, bucket_ms)
    return opened.where(F.col("restart_ms").isNotNull())


def implied_sessions(events: DataFrame, unclosed: DataFrame | None = None,
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Sessions cut short by a shutdown, closed at the last untagged activity.

    For each unclosed start with a next restart, the stop is the latest event
    of that install without a session id strictly between start and restart.
    Events carrying any session id are ignored. No such event, no row.
    """
    unclosed = unclosed_sessions(events) if unclosed is None else unclosed
    opened, restarts = _restart_scan(events, unclosed, bucket_ms)
    return (opened.where(F.col("restart_ms").isNotNull())
            .join(restarts, ["install_id", "restart_ms"])
            .where(F.col("prev_free") > F.col("start_ms"))
            .select("install_id", "session_id", "start_ms", "user_key",
                    F.col("prev_free").alias("stop_ms"),
                    ((F.col("prev_free") - F.col("start_ms")) / F.lit(1000.0)).alias("duration_s"),
                    F.lit(True).alias("implied")))


def build_sessions(events: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """All sessions: explicit pairs plus implied sessions (bag union)."""
    return pair_sessions(events).unionByName(implied_sessions(events, bucket_ms=bucket_ms))

