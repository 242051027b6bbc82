"""Attaching sessions and users to events.

Interval assignment finds, for each event time, the covering session of its
install that is lowest by (class, start, session id). Installs are heavily
skewed and a cloned disk image can run many sessions at once on one install,
so no step pairs events with sessions: the work is a set of as-of lookups in
windows per (install, time bucket), with a summary of one row per install
and bucket carrying each lookup across bucket borders.

* A session is *useful* when no session earlier in (start, id) order stops
  at or after its stop. The lowest covering session of any time is useful,
  and useful sessions stop in increasing order, so the lowest covering
  session of time ``t`` is the useful session with the smallest stop >= t,
  provided it started by ``t``.
* The number of distinct session ids covering ``t`` is a prefix sum of +1 at
  each start and -1 just after each stop of the merged intervals of an id.

Only narrow columns (ids and times) take part; the wide event rows meet the
result once, in a join on ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import round_half_away
from eventide.operators.sessions import DEFAULT_BUCKET_MS, bucket_of
from eventide.schema import SESSION_START, SESSION_STOP


def usable_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions whose interval can contain a time.

    Intervals with a NULL end or whose stop precedes their start contain
    nothing.
    """
    return sessions.where(F.col("install_id").isNotNull() & F.col("start_ms").isNotNull()
                          & F.col("stop_ms").isNotNull() & F.col("session_id").isNotNull()
                          & (F.col("start_ms") <= F.col("stop_ms")))


def _carried(scanned: DataFrame, keys: list[str], value: Column, agg, later: bool,
             name: str) -> DataFrame:
    """Per (keys, bucket): ``agg`` of ``value`` over all earlier (or later) buckets."""
    order = F.col("bucket").desc() if later else F.col("bucket").asc()
    return (scanned.groupBy(*keys, "bucket").agg(agg(value).alias("_b"))
            .withColumn(name, agg("_b").over(Window.partitionBy(*keys).orderBy(order)
                                            .rowsBetween(Window.unboundedPreceding, -1)))
            .select(*keys, "bucket", name))


def useful_sessions(sessions: DataFrame, cls: Column, bucket_ms: int) -> DataFrame:
    """Sessions not dominated by an earlier one of their install and class.

    Earlier means lower (start, session id), then longer; dominated means an
    earlier session stops at or after this one's stop.
    """
    keys = ["install_id", "cls"]
    s = (usable_sessions(sessions)
         .select("install_id", cls.alias("cls"), "session_id", "start_ms", "stop_ms")
         .withColumn("bucket", bucket_of("start_ms", bucket_ms)))
    earlier = (Window.partitionBy(*keys, "bucket")
               .orderBy("start_ms", "session_id", F.col("stop_ms").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    scanned = s.withColumn("_prev_in", F.max("stop_ms").over(earlier))
    before = _carried(scanned, keys, F.col("stop_ms"), F.max, later=False, name="_prev_before")
    prev = F.greatest("_prev_in", "_prev_before")
    return (scanned.join(before, [*keys, "bucket"])
            .where(prev.isNull() | (F.col("stop_ms") > prev))
            .select(*keys, "session_id", "start_ms", "stop_ms"))


def lowest_covering(points: DataFrame, sessions: DataFrame, by_class: bool,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``doc_id -> assigned``: the covering session lowest by (class, start, id).

    ``points`` has ``doc_id``, ``install_id`` and ``event_ms``. With
    ``by_class`` explicit sessions come before implied ones: both classes are
    looked up in the same window pass, each with its own conditional minimum.
    Points without a covering session get no row.
    """
    cls = F.col("implied") if by_class else F.lit(False)
    useful = useful_sessions(sessions, cls, bucket_ms)
    session_rows = useful.select(
        "install_id", F.col("stop_ms").alias("t"), F.lit(None).cast("bigint").alias("doc_id"),
        "cls", F.struct("stop_ms", "start_ms", "session_id").alias("cand"))
    point_rows = (points.where(F.col("install_id").isNotNull() & F.col("event_ms").isNotNull())
                  .select("install_id", F.col("event_ms").alias("t"), "doc_id",
                          F.lit(None).cast("boolean").alias("cls"),
                          F.lit(None).cast(session_rows.schema["cand"].dataType).alias("cand")))
    rows = session_rows.unionByName(point_rows).withColumn("bucket", bucket_of("t", bucket_ms))
    at_or_after = (Window.partitionBy("install_id", "bucket").orderBy(F.col("t").desc())
                   .rangeBetween(Window.unboundedPreceding, 0))
    explicit = F.when(~F.col("cls"), F.col("cand"))
    implied = F.when(F.col("cls"), F.col("cand"))
    scanned = (rows.withColumn("_x_in", F.min(explicit).over(at_or_after))
               .withColumn("_i_in", F.min(implied).over(at_or_after)))
    later = (Window.partitionBy("install_id").orderBy(F.col("bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    after = (scanned.groupBy("install_id", "bucket")
             .agg(F.min(explicit).alias("_bx"), F.min(implied).alias("_bi"))
             .select("install_id", "bucket", F.min("_bx").over(later).alias("_x_after"),
                     F.min("_bi").over(later).alias("_i_after")))
    x = F.least("_x_in", "_x_after")
    i = F.least("_i_in", "_i_after")

    def covering_id(c):
        return F.when(c.getField("start_ms") <= F.col("t"), c.getField("session_id"))

    return (scanned.where(F.col("doc_id").isNotNull()).join(after, ["install_id", "bucket"])
            .select("doc_id", "install_id",
                    F.coalesce(covering_id(x), covering_id(i)).alias("assigned"))
            .where(F.col("assigned").isNotNull()))


def merged_intervals(sessions: DataFrame) -> DataFrame:
    """Per (install, session id), the union of its intervals as disjoint intervals."""
    s = usable_sessions(sessions).select("install_id", "session_id", "start_ms", "stop_ms")
    by_id = Window.partitionBy("install_id", "session_id").orderBy("start_ms", "stop_ms")
    reach = F.max("stop_ms").over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    islands = (s.withColumn("_new", (reach.isNull() | (F.col("start_ms") > reach)).cast("int"))
               .withColumn("_island", F.sum("_new").over(
                   by_id.rowsBetween(Window.unboundedPreceding, 0))))
    return (islands.groupBy("install_id", "session_id", "_island")
            .agg(F.min("start_ms").alias("start_ms"), F.max("stop_ms").alias("stop_ms"))
            .drop("_island"))


def covering_counts(points: DataFrame, sessions: DataFrame,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``doc_id -> covering``: distinct session ids whose interval contains the time."""
    merged = merged_intervals(sessions)
    deltas = (merged.select("install_id", F.col("start_ms").alias("t"), F.lit(1).alias("d"))
              .unionByName(merged.select("install_id", (F.col("stop_ms") + 1).alias("t"),
                                         F.lit(-1).alias("d")))
              .withColumn("doc_id", F.lit(None).cast("bigint")))
    point_rows = (points.where(F.col("install_id").isNotNull() & F.col("event_ms").isNotNull())
                  .select("install_id", F.col("event_ms").alias("t"), F.lit(0).alias("d"), "doc_id"))
    rows = deltas.unionByName(point_rows).withColumn("bucket", bucket_of("t", bucket_ms))
    upto = (Window.partitionBy("install_id", "bucket").orderBy("t")
            .rangeBetween(Window.unboundedPreceding, 0))
    scanned = rows.withColumn("_in", F.sum("d").over(upto))
    before = _carried(scanned, ["install_id"], F.col("d"), F.sum, later=False, name="_before")
    return (scanned.where(F.col("doc_id").isNotNull()).join(before, ["install_id", "bucket"])
            .select("doc_id", (F.col("_in") + F.coalesce("_before", F.lit(0))).cast("bigint")
                    .alias("covering")))


def best_session(points: DataFrame, sessions: DataFrame, order: list[str],
                 bucket_ms: int = DEFAULT_BUCKET_MS, carry: list[str] | None = None,
                 count: bool = False) -> DataFrame:
    """For each point with a covering session, the lowest one by ``order``.

    ``order`` is ``["implied", "start_ms"]`` (explicit sessions first) or
    ``["start_ms"]``; ties fall to the session id. Returns ``doc_id``,
    ``install_id``, ``assigned``, ``covering`` (distinct covering session
    ids, when ``count``) and the point columns named in ``carry``.
    """
    if order not in (["implied", "start_ms"], ["start_ms"]):
        raise ValueError(f"unsupported session order: {order}")
    carry = carry or []
    best = lowest_covering(points, sessions, by_class=order[0] == "implied", bucket_ms=bucket_ms)
    if count:
        best = best.join(covering_counts(points, sessions, bucket_ms), "doc_id")
    else:
        best = best.withColumn("covering", F.lit(None).cast("bigint"))
    if carry:
        best = best.join(points.select("doc_id", *carry), "doc_id")
    return best.select("doc_id", "install_id", "assigned", "covering", *carry)


def session_assignments(events: DataFrame, sessions: DataFrame,
                        bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``doc_id -> assigned`` for events without a session id.

    With several covering sessions, the lowest (implied, start_ms, session_id)
    wins: explicit before implied.
    """
    untagged = events.where(F.col("session_id").isNull())
    return best_session(untagged, sessions, ["implied", "start_ms"], bucket_ms)


def assign_sessions(events: DataFrame, sessions: DataFrame,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Give each event without a session id the session that contains its time.

    The row count is unchanged; stored session ids are kept.
    """
    assigned = session_assignments(events, sessions, bucket_ms).select("doc_id", "assigned")
    return (events.join(assigned, "doc_id", "left")
            .withColumn("session_id", F.coalesce("session_id", "assigned"))
            .drop("assigned"))


def session_user_keys(sessions: DataFrame) -> DataFrame:
    """One user key per (install, session): lowest (implied, start_ms), then key."""
    return (sessions.where(F.col("user_key").isNotNull() & F.col("install_id").isNotNull()
                           & F.col("session_id").isNotNull())
            .groupBy("install_id", "session_id")
            .agg(F.min(F.struct("implied", "start_ms", "user_key")).alias("k"))
            .select("install_id", "session_id", F.col("k.user_key").alias("session_key")))


def backfill_user_key(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fill a missing user key from the session the event belongs to.

    Only rows with a NULL key and a session id take part in the lookup, so
    the many untagged rows never meet the join (their NULL keys would all
    hash to one task).
    """
    needs = (F.col("user_key").isNull() & F.col("session_id").isNotNull()
             & F.col("install_id").isNotNull())
    found = (events.where(needs).select("doc_id", "install_id", "session_id")
             .join(session_user_keys(sessions), ["install_id", "session_id"])
             .select("doc_id", "session_key"))
    return (events.join(found, "doc_id", "left")
            .withColumn("user_key", F.coalesce("user_key", "session_key"))
            .drop("session_key"))


def reassign_sessions_legacy(events: DataFrame, sessions: DataFrame,
                             bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Legacy assignment: every non-boundary event gets its covering session.

    Sessions are legacy pairs (install from the start). The lowest
    (start_ms, session_id) covering session replaces any stored id; no cover
    gives NULL. Rows with a NULL event, and session starts and stops, keep
    their id.
    """
    ordinary = F.col("event").isNotNull() & ~F.col("event").isin(SESSION_START, SESSION_STOP)
    assigned = best_session(events.where(ordinary), sessions, ["start_ms"], bucket_ms)
    return (events.join(assigned.select("doc_id", "assigned"), "doc_id", "left")
            .withColumn("session_id", F.when(ordinary, F.col("assigned"))
                        .otherwise(F.col("session_id")))
            .drop("assigned"))


def session_user_tokens(sessions: DataFrame) -> DataFrame:
    """One token per session id (any install): lowest start (NULL last), then token."""
    return (sessions.where(F.col("user_token").isNotNull())
            .groupBy("session_id")
            .agg(F.min(F.struct(F.col("start_ms").isNull().alias("n"), "start_ms",
                                "user_token")).alias("k"))
            .select("session_id", F.col("k.user_token").alias("session_token")))


def backfill_user_token(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Legacy: fill a missing user token from its session id's sessions."""
    needs = F.col("user_token").isNull() & F.col("session_id").isNotNull()
    found = (events.where(needs).select("doc_id", "session_id")
             .join(session_user_tokens(sessions), "session_id")
             .select("doc_id", "session_token"))
    return (events.join(found, "doc_id", "left")
            .withColumn("user_token", F.coalesce("user_token", "session_token"))
            .drop("session_token"))


def stop_durations(events: DataFrame, per_install: bool = True) -> DataFrame:
    """``session_duration`` on each session stop: whole seconds since the earliest start.

    Rounded half away from zero. Matched on (install, session), or on the
    session id alone with ``per_install=False`` (legacy). NULL on every other
    row, and on stops without a timed start.
    """
    keys = ["install_id", "session_id"] if per_install else ["session_id"]
    keyed = F.col("session_id").isNotNull() & F.col("event_ms").isNotNull()
    if per_install:
        keyed = keyed & F.col("install_id").isNotNull()
    first_start = (events.where(keyed & (F.col("event") == SESSION_START))
                   .groupBy(*keys).agg(F.min("event_ms").alias("first_start_ms")))
    stamped = (events.where(keyed & (F.col("event") == SESSION_STOP))
               .select("doc_id", *keys, "event_ms")
               .join(first_start, keys)
               .select("doc_id", round_half_away(F.col("event_ms") - F.col("first_start_ms"))
                       .alias("stamped_duration")))
    return (events.join(stamped, "doc_id", "left")
            .withColumn("session_duration", F.col("stamped_duration"))
            .drop("stamped_duration"))
