"""Removal of re-uploaded copies.

A log file can be shipped again days later, so copies of one line sit under
different document ids and ingest days. Copies share (file, byte offset,
install); records without a file position cannot be recognised as copies and
are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import blank_to_null, event_key, is_positioned

FIRST_COPY_ORDER = ["ingest_ts", "doc_id"]


def with_event_key(events: DataFrame) -> DataFrame:
    """Add ``event_key``, the identity used for dedup."""
    return events.withColumn(
        "event_key", event_key("source", "byte_offset", "install_id", "doc_id"))


def _dedup_keys(source=None, install=None) -> list:
    source = F.col("source") if source is None else source
    install = F.col("install_id") if install is None else install
    pos = is_positioned(source, "byte_offset", install)
    return [F.when(pos, source), F.when(pos, F.col("byte_offset")),
            F.when(pos, install), F.when(~pos, F.col("doc_id"))]


def _document_keys(install_path: str) -> list:
    # The same identity read from a stored document, where empty text means
    # missing, without normalising the whole document first.
    return _dedup_keys(blank_to_null(F.col("source")), blank_to_null(F.col(install_path)))


def copy_rank(events: DataFrame) -> DataFrame:
    """Add ``_copy_rank``: 1 for the copy that dedup keeps, 2.. for later copies."""
    order = Window.partitionBy(*_dedup_keys()).orderBy(*FIRST_COPY_ORDER)
    return events.withColumn("_copy_rank", F.row_number().over(order))


def dedup_documents(docs: DataFrame, install_path: str = "json.installID") -> DataFrame:
    """:func:`dedup_events` applied to stored documents before normalisation.

    The key needs only the file, offset and install, so copies are dropped
    before the per-row parsing of normalisation runs, and that parsing runs
    after the shuffle, spread over all shuffle partitions.
    """
    return _first_per_group(docs, _document_keys(install_path))


def _first_per_group(events: DataFrame, keys: list) -> DataFrame:
    # row_number() == 1 lets Spark insert a partial group limit before the
    # shuffle, so every map task sends at most one row per key: a hot key is
    # reduced map-side instead of landing whole in one reducer.
    order = Window.partitionBy(*keys).orderBy(*FIRST_COPY_ORDER)
    return (events.withColumn("_copy_rank", F.row_number().over(order))
            .where(F.col("_copy_rank") == 1).drop("_copy_rank"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event: the earliest copy (ingest_ts, doc_id) of each line.

    Positioned rows group on (source, byte_offset, install_id); every
    unpositioned row is its own group. Idempotent.
    """
    return _first_per_group(events, _dedup_keys())


def dedup_documents_by_position(docs: DataFrame) -> DataFrame:
    """:func:`dedup_by_position` applied to stored documents before normalisation."""
    return _first_per_group(docs, [blank_to_null(F.col("source")), F.col("byte_offset"),
                                   blank_to_null(F.col("json.installID"))])


def dedup_by_position(events: DataFrame) -> DataFrame:
    """Legacy dedup: one row per (source, byte_offset, install_id), NULLs equal.

    All records of an install that lack a position collapse to one.
    """
    return _first_per_group(events, ["source", "byte_offset", "install_id"])


def count_events(events: DataFrame) -> DataFrame:
    """The single figure the cleaner reports: how many events."""
    return events.agg(F.count(F.lit(1)).alias("events"))
