"""Session rebuild and assignment: a golden timeline and a brute-force check."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import enrich, sessions
from eventide.plans.cleaning import apply_enrichment, enrichment
from tests.helpers import events_frame

BASE = 1530414000000  # 2018-07-01T03:00:00Z


def t(seconds):
    return BASE + int(seconds * 1000)


# (row, install, time in s, event, stored session, key, token)
TIMELINE = [
    (1, "A", 0, "Start", None), (2, "A", 10, "SessionStart", "s1"), (3, "A", 10, "click", None),
    (4, "A", 20.5, "click", None), (5, "A", 20.5, "SessionStop", "s1"), (6, "A", 25, "click", None),
    (7, "A", 30, "SessionStart", "s2"), (8, "A", 35, "click", None),
    (9, "A", 40, "SessionStart", "s3"), (10, "A", 42, "click", None),
    (11, "A", 45, "SessionStop", "s3"), (12, "A", 50, "click", None), (13, "A", 55, "click", "s2"),
    (14, "A", 60, "Start", None), (15, "A", 70, "SessionStart", "s4"), (16, "A", 80, "Start", None),
    (17, "A", 90, "SessionStart", "s5"), (18, "A", 95, "click", None), (19, "B", 15, "click", None),
    (20, "B", 20, "SessionStop", "s6"), (21, "B", 21, "click", None),
    (22, "B", 22.5, "SessionStart", "s6"),
]
AFTER_ASSIGN = {1: None, 2: "s1", 3: "s1", 4: "s1", 5: "s1", 6: None, 7: "s2", 8: "s2", 9: "s3",
                10: "s3", 11: "s3", 12: "s2", 13: "s2", 14: None, 15: "s4", 16: None, 17: "s5",
                18: None, 19: None, 20: "s6", 21: None, 22: "s6"}
AFTER_LEGACY = {1: None, 2: "s1", 3: "s1", 4: "s1", 5: "s1", 6: None, 7: "s2", 8: None, 9: "s3",
                10: "s3", 11: "s3", 12: None, 13: None, 14: None, 15: "s4", 16: None, 17: "s5",
                18: None, 19: None, 20: "s6", 21: None, 22: "s6"}


def timeline(spark):
    rows = []
    for row, inst, sec, event, sid in TIMELINE:
        starts = event == "SessionStart"
        rows.append((row, inst, sid, event, t(sec), f"k{sid[1:]}" if starts else None,
                     f"t{sid[1:]}" if starts else None))
    return events_frame(spark, rows)


@pytest.mark.parametrize("bucket_ms", [1000, 3_600_000])
def test_golden_sessions(spark, bucket_ms):
    ev = timeline(spark)
    got = sorted(tuple(r) for r in sessions.build_sessions(ev, bucket_ms).collect())
    assert got == sorted([
        ("A", "s1", t(10), "k1", t(20.5), 10.5, False),
        ("A", "s2", t(30), "k2", t(50), 20.0, True),
        ("A", "s3", t(40), "k3", t(45), 5.0, False),
        ("B", "s6", t(22.5), "k6", t(20), -2.5, False),
    ])


@pytest.mark.parametrize("bucket_ms", [1000, 3_600_000])
def test_golden_assignment_and_keys(spark, bucket_ms):
    ev = timeline(spark)
    built = sessions.build_sessions(ev, bucket_ms)
    assigned = enrich.assign_sessions(ev, built, bucket_ms)
    got = {r["doc_id"]: r["session_id"] for r in assigned.collect()}
    assert got == AFTER_ASSIGN
    filled = apply_enrichment(ev, enrichment(ev, built, bucket_ms))
    keys = {r["doc_id"]: (r["session_id"], r["user_key"]) for r in filled.collect()}
    for doc, (sid, key) in keys.items():
        assert key == (f"k{sid[1:]}" if sid else None), doc


def test_golden_legacy_assignment_and_durations(spark):
    ev = timeline(spark)
    pairs = sessions.pair_sessions_global(ev)
    moved = {r["doc_id"]: r["session_id"]
             for r in enrich.reassign_sessions_legacy(ev, pairs, 1000).collect()}
    assert moved == AFTER_LEGACY
    stamped = {r["doc_id"]: r["session_duration"] for r in enrich.stop_durations(ev).collect()}
    assert {d: v for d, v in stamped.items() if v is not None} == {5: 11, 11: 5, 20: -3}


def test_pairs_are_m_by_n_and_per_install(spark):
    ev = events_frame(spark, [
        (1, "A", "x", "SessionStart", 1, "k", None), (2, "A", "x", "SessionStart", 2, "k", None),
        (3, "A", "x", "SessionStop", 5, None, None), (4, "A", "x", "SessionStop", 6, None, None),
        (5, "A", "y", "SessionStart", 1, None, "tok"), (6, "B", "y", "SessionStop", 9, None, None)])
    assert sessions.pair_sessions(ev).count() == 4
    glob = sessions.pair_sessions_global(ev).where(F.col("session_id") == "y").collect()
    assert [(r["install_id"], r["stop_ms"]) for r in glob] == [("A", 9)]


def test_restart_at_start_instant_and_activity_at_restart(spark):
    ev = events_frame(spark, [
        (1, "A", "s", "SessionStart", 100, None, None), (2, "A", None, "Start", 100, None, None),
        (3, "A", None, "click", 200, None, None), (4, "A", None, "Start", 200, None, None),
        (5, "B", "u", "SessionStart", 100, None, None), (6, "B", None, "click", 150, None, None),
        (7, "B", None, "Start", 300, None, None)])
    nxt = {r["install_id"]: r["restart_ms"] for r in sessions.next_restart(ev, bucket_ms=50).collect()}
    assert nxt == {"A": 200, "B": 300}
    implied = {r["install_id"]: r["stop_ms"] for r in sessions.implied_sessions(ev, bucket_ms=50).collect()}
    assert implied == {"B": 150}


def brute_force(rows):
    """Sessions, assignments and keys by direct enumeration of the rules."""
    def timed(r):
        return r[1] is not None and r[4] is not None
    starts = [r for r in rows if r[3] == "SessionStart" and r[1] and r[2]]
    stops = [r for r in rows if r[3] == "SessionStop" and r[1] and r[2]]
    pairs = [(a[1], a[2], a[4], a[5], b[4],
              None if a[4] is None or b[4] is None else (b[4] - a[4]) / 1000.0, False)
             for a in starts for b in stops if (a[1], a[2]) == (b[1], b[2])]
    stopped = {(b[1], b[2]) for b in stops}
    groups = {}
    for a in starts:
        if a[4] is not None and (a[1], a[2]) not in stopped:
            groups.setdefault((a[1], a[2]), []).append(a)
    implied = []
    for (inst, sid), group in groups.items():
        first = min(a[4] for a in group)
        keys = [a[5] for a in group if a[4] == first and a[5] is not None]
        key = min(keys) if keys else None
        restarts = [r[4] for r in rows if timed(r) and r[1] == inst and r[3] == "Start" and r[4] > first]
        if not restarts:
            continue
        restart = min(restarts)
        free = [r[4] for r in rows if timed(r) and r[1] == inst and r[2] is None
                and first < r[4] < restart]
        if free:
            implied.append((inst, sid, first, key, max(free), (max(free) - first) / 1000.0, True))
    built = pairs + implied
    assigned, counts = {}, {}
    for r in rows:
        if r[2] is None and timed(r):
            cover = [s for s in built if s[0] == r[1] and s[2] is not None and s[4] is not None
                     and s[2] <= r[4] <= s[4]]
            if cover:
                assigned[r[0]] = min(cover, key=lambda s: (s[6], s[2], s[1]))[1]
                counts[r[0]] = len({s[1] for s in cover})
    return sorted(built, key=repr), assigned, counts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for doc in range(1, 400):
        inst = rng.choice(["A", "B", "C", None])
        event = rng.choice(["SessionStart", "SessionStop", "Start", "click", "click", "key", None])
        sid = rng.choice(["s1", "s2", "s3", "s4", None]) if event in ("SessionStart", "SessionStop") \
            else rng.choice([None, None, None, "s1"])
        ms = rng.choice([None] + list(range(0, 2000, 7)))
        key = rng.choice([None, "k1", "k2"]) if event == "SessionStart" else None
        rows.append((doc, inst, sid, event, ms, key, None))
    ev = events_frame(spark, rows)
    want_sessions, want_assigned, want_counts = brute_force(rows)
    for bucket in (13, 100, 10_000):
        got = sorted((tuple(r) for r in sessions.build_sessions(ev, bucket).collect()), key=repr)
        assert got == want_sessions, bucket
        built = sessions.build_sessions(ev, bucket)
        got_assigned = {r["doc_id"]: r["assigned"]
                        for r in enrich.session_assignments(ev, built, bucket).collect()}
        assert got_assigned == want_assigned, bucket
        untagged = ev.where(F.col("session_id").isNull())
        got_counts = {r["doc_id"]: r["covering"] for r in
                      enrich.best_session(untagged, built, ["implied", "start_ms"], bucket,
                                          count=True).collect()}
        assert got_counts == want_counts, bucket
