"""Extract jobs: store documents to flat CSV extracts, and back.

Period jobs take the path of a day-partitioned store (see
:mod:`eventide.sources.store`); predicate jobs read documents from a table
folder, as they span all days anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import extract, layout
from eventide.plans.cleaning import logger, run_cleaner
from eventide.session import materialize, new_work_dir, use_utc
from eventide.sources import csv, store
from eventide.sources.tables import shipped_events

DEFAULT_PREDICATE = "json.event = 'error' OR beat.version = '5.4.1'"


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document as a flat, all-text extract row."""
    use_utc(spark)
    return layout.flatten_events(shipped_events(spark, tables_dir))


def extract_where(spark: SparkSession, tables_dir: str,
                  predicate: Column | str = DEFAULT_PREDICATE) -> DataFrame:
    """Documents across all days matching a predicate, in document layout."""
    use_utc(spark)
    return layout.document_layout(extract.extract_where(shipped_events(spark, tables_dir),
                                                        predicate))


def _exported(flat: DataFrame, out_dir: str) -> DataFrame:
    """Write an extract as CSV; its rows are computed once and returned as they were."""
    rows = materialize(flat, "extract")
    csv.export_extract(rows, out_dir)
    return rows


def extract_by_query(spark: SparkSession, tables_dir: str,
                     predicate: Column | str = DEFAULT_PREDICATE,
                     out_dir: str | None = None) -> DataFrame:
    """Documents matching a predicate, flattened and written as a headed CSV extract."""
    use_utc(spark)
    flat = layout.flatten_events(extract.extract_where(shipped_events(spark, tables_dir),
                                                       predicate))
    return _exported(flat, out_dir or new_work_dir(spark, "extract-query"))


def drop_envelope_fields(spark: SparkSession, tables_dir: str,
                         paths: list[str] | None = None) -> DataFrame:
    """Documents without the listed envelope fields, in document layout."""
    use_utc(spark)
    return layout.document_layout(layout.drop_fields(shipped_events(spark, tables_dir), paths),
                                  present_only=True)


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat extract written as headed CSV and read back as all-text columns."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "csv-round-trip")
    csv.export_extract(layout.flatten_events(shipped_events(spark, tables_dir)), out_dir)
    return csv.read_extract(spark, out_dir)


# Jobs over the day-partitioned store.

def store_extract_day(spark: SparkSession, store_dir: str, which: str = "today",
                      now: str | dt.datetime = "2024-04-15T12:00:00Z") -> DataFrame:
    """Documents ingested today or yesterday, read from the matching day folders."""
    use_utc(spark)
    return layout.document_layout(extract.extract_day(store.read_store(spark, store_dir),
                                                      which, now))


def store_extract_month(spark: SparkSession, store_dir: str, which: str = "last-month",
                        now: str | dt.datetime = "2024-04-15T12:00:00Z") -> DataFrame:
    """Documents of this or last calendar month, read from those day folders."""
    use_utc(spark)
    return layout.document_layout(extract.extract_month(store.read_store(spark, store_dir),
                                                        which, now))


def store_extract_partitions(spark: SparkSession, store_dir: str,
                             pattern: str = "2024.0*.1*") -> DataFrame:
    """Documents whose ingest-day label matches a pattern."""
    use_utc(spark)
    return layout.document_layout(extract.extract_partitions(store.read_store(spark, store_dir),
                                                             pattern))


def store_extract_period(spark: SparkSession, store_dir: str, selector: str = "2024.04",
                         now: str | dt.datetime = "2024-04-15T12:00:00Z",
                         out_dir: str | None = None) -> DataFrame:
    """A period's documents, flattened and written as a headed CSV extract."""
    use_utc(spark)
    docs = extract.extract_period(store.read_store(spark, store_dir), selector, now)
    return _exported(layout.flatten_events(docs), out_dir or new_work_dir(spark, "extract-period"))


def store_scan_mixed(spark: SparkSession, store_dir: str) -> DataFrame:
    """All days of a store whose days hold different field sets, as one table."""
    use_utc(spark)
    return layout.document_layout(store.read_store(spark, store_dir))


def store_clean_period(spark: SparkSession, store_dir: str, selector: str = "2024.04",
                       now: str | dt.datetime = "2024-04-15T12:00:00Z",
                       out_dir: str | None = None) -> DataFrame:
    """Run the cleaner over one extracted period alone.

    Sessions crossing the period's edges are cut or missing, as when an
    extract is cleaned on its own. Writes telemetry, sessions and
    installations of the period and returns the telemetry.
    """
    use_utc(spark)
    docs = extract.extract_period(store.read_store(spark, store_dir), selector, now)
    result, _ = run_cleaner(spark, docs.drop(store.PARTITION_COLUMN), out_dir)
    return result.telemetry


def combine_extracts(spark: SparkSession, extract_dirs: list[str]) -> DataFrame:
    """Several CSV extracts with differing headers as one all-text table."""
    return csv.combine_extracts(spark, extract_dirs)


def clean_extracts(spark: SparkSession, extract_dirs: list[str], out_dir: str | None = None) -> DataFrame:
    """Clean several CSV extracts together; sessions may span them.

    Writes the cleaned events as headed CSV (gzip) and sessions and installations as tables below
    ``out_dir``, and returns the events ordered by time. An extract has no document ids, so
    rows are numbered anew and these numbers left out.
    """
    use_utc(spark)
    out_dir = (out_dir or new_work_dir(spark, "clean-extracts")).rstrip("/")
    docs = layout.documents_of_extract(csv.combine_extracts(spark, extract_dirs))
    numbered = materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "extract-documents")
    result, count = run_cleaner(spark, numbered, out_dir)
    logger.info("%d cleaned events", count)
    events = result.telemetry.drop("doc_id", "event_key")
    csv.export_csv(events, f"{out_dir}/telemetry-csv", compression="gzip")
    return events
