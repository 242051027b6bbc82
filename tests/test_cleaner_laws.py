"""Laws of the cleaner: reruns, re-uploads and incremental refresh."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from eventide.operators.dedup import dedup_documents, dedup_events
from eventide.operators.sessions import build_sessions
from eventide.plans.cleaning import clean_documents, run_cleaner, store_events
from eventide.sources.tables import shipped_events


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rerun_and_reuploads_change_nothing(spark, small_tables, tmp_path):
    docs = shipped_events(spark, small_tables)
    first, n1 = run_cleaner(spark, docs, str(tmp_path / "a"))
    first_rows = rows_of(first.telemetry)
    again, n2 = run_cleaner(spark, docs, str(tmp_path / "a"))
    assert n1 == n2 == dedup_documents(docs).count()
    assert first_rows == rows_of(again.telemetry)
    offset = docs.agg(F.max("doc_id")).first()[0] + 1
    copies = (docs.where(F.col("source").isNotNull() & F.col("byte_offset").isNotNull()
                         & F.col("json.installID").isNotNull())
              .withColumn("doc_id", F.col("doc_id") + F.lit(offset))
              .withColumn("ingest_ts", F.col("ingest_ts") + F.expr("INTERVAL 3 DAYS")))
    more, n3 = run_cleaner(spark, docs.unionByName(copies), str(tmp_path / "b"))
    assert n3 == n1
    assert rows_of(more.telemetry) == rows_of(again.telemetry)
    assert rows_of(more.sessions) == rows_of(again.sessions)
    assert rows_of(more.installations) == rows_of(again.installations)


def test_dedup_is_idempotent(spark, small_tables):
    events = store_events(shipped_events(spark, small_tables))
    once = dedup_events(events)
    assert rows_of(dedup_events(once)) == rows_of(once)


def _files(root):
    import os
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(folder, n)] = os.path.getmtime(os.path.join(folder, n))
    return out


def test_whole_documents_are_moved_once(spark, small_tables, capsys):
    events, _ = clean_documents(shipped_events(spark, small_tables), ["doc_id", "session_id", "error_stack"])
    events.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    moved = [n for n in nodes if re.match(r"\s*\(\d+\) Exchange\n", n) and re.search("json#|stack#", n)]
    assert len(moved) == 1
