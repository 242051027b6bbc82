"""Physical plans keep the work in the JVM and avoid quadratic joins."""

from eventide.operators.dedup import dedup_events
from eventide.operators.enrich import session_assignments
from eventide.operators.sessions import build_sessions
from eventide.plans.cleaning import clean_events, store_events
from eventide.sources.tables import shipped_events

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaner_plan_is_jvm_only_and_has_no_nested_loops(spark, small_tables):
    deduped = dedup_events(store_events(shipped_events(spark, small_tables)))
    result = clean_events(deduped)
    for df in (result.telemetry, result.sessions, result.installations):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text


def test_dedup_limits_groups_before_the_shuffle(spark, small_tables):
    deduped = dedup_events(store_events(shipped_events(spark, small_tables)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(deduped)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") < text.rindex("Exchange")


def test_assignment_pairs_no_events_with_sessions(spark, small_tables):
    ev = dedup_events(store_events(shipped_events(spark, small_tables)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(session_assignments(ev, build_sessions(ev)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Every window is keyed by install and time bucket (or by install over
    # per-bucket summaries); no join condition compares event and session times.
    assert "Window [" in text and "bucket" in text
    assert "<= event_ms" not in text and "event_ms <=" not in text
    for op in FORBIDDEN:
        assert op not in text


def test_scans_prune_columns(spark, small_tables):
    df = shipped_events(spark, small_tables).select("doc_id", "json.event")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<doc_id:bigint,json:struct<event:string>>" in text
