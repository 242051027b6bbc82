"""Normalisation of stored documents into the flat, typed telemetry schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schema
from eventide.functions import (blank_to_null, epoch_time, modifier_keys, parse_as, parse_long,
                                schema_version, version_below)
from eventide.operators.layout import has_path, leaf, value_first, value_scalar


Mapping = dict[str, tuple[str, str]]


def normalize_events(docs: DataFrame, mapping: Mapping | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Select, rename and type the known fields of each document.

    ``mapping`` says where each column is stored and its type (see
    :func:`eventide.schema.default_mapping`); a field that the documents lack is NULL.
    Empty text becomes NULL first. Time text becomes ``event_ms``; integer
    fields become bigint (malformed -> NULL); modifier keys are joined; a
    ``value`` holding a JSON array is split into ``value``/``value_first``.
    One row per document; ``session_duration`` is left NULL. Columns named in ``also`` are
    carried along.
    """
    mapping = schema.default_mapping() if mapping is None else mapping

    def stored(column: str) -> Column:
        path = mapping.get(column, ("", ""))[0]
        return leaf(path) if has_path(docs.schema, path) else F.lit(None)

    def text(column: str) -> Column:
        return stored(column).cast("string")

    derived = {
        "schema_version": schema_version(text("shipper_version"), text("declared_version")),
        "event_ms": epoch_time(text("event_time")),
        "modifier_keys": modifier_keys(F.transform(stored("modifier_keys").cast("array<string>"), blank_to_null)),
        "value": blank_to_null(value_scalar(text("value"))),
        "value_first": blank_to_null(value_first(text("value"))),
        "session_duration": F.lit(None).cast("bigint"),
    }
    cols = []
    for name, default_type in schema.TELEMETRY_SCHEMA:
        kind = mapping.get(name, ("", default_type))[1]
        if name in derived:
            c = derived[name]
        elif name in ("doc_id", "ingest_ts", "byte_offset"):
            c = stored(name).cast(kind)
        elif kind == "bigint":
            c = parse_long(text(name))
        else:
            c = blank_to_null(text(name)).cast(kind)
        cols.append(c.alias(name))
    return docs.select(*cols, *also)


# Column, stored field and type.
Declared = tuple[str, str, str]
DECLARED_INTEGERS: tuple[Declared, ...] = (
    ("button", "json.data.button", "bigint"),
    ("distance", "json.data.distance", "bigint"),
    ("key_time", "json.data.keyTime", "bigint"),
)


def conform_types(docs: DataFrame, declared: Sequence[Declared] = DECLARED_INTEGERS) -> DataFrame:
    """The declared columns of each document, read from text; what doesn't fit its type is NULL."""
    return docs.select("doc_id", *[parse_as(leaf(path), kind).alias(name) for name, path, kind in declared])


def conform_and_check(docs: DataFrame, declared: Sequence[Declared]) -> DataFrame:
    """:func:`conform_types` with ``misfits``, the columns whose text doesn't fit their type.

    They are named in the order of ``declared``, joined by commas; NULL if all fit. Missing,
    empty and blank texts are no misfits.
    """
    wrong = [F.when(~leaf(path).rlike(r"^\s*\z") & parse_as(leaf(path), kind).isNull(), name)
             for name, path, kind in declared]
    typed = [parse_as(leaf(path), kind).alias(name) for name, path, kind in declared]
    return docs.select("doc_id", *typed, F.nullif(F.concat_ws(",", *wrong), F.lit("")).alias("misfits"))


def upgrade_user_keys(events: DataFrame, below: str = "0.3.0") -> DataFrame:
    """Bring old collectors' session markers up to date.

    Before ``below`` (text order), SessionBegin and SessionEnd carried the
    user key in ``value``; such rows take ``user_key = value``, even when
    ``value`` is NULL or a key was present.
    """
    old_marker = (F.col("event").isin(*schema.LEGACY_MARKERS)
                  & version_below(F.col("schema_version"), below, "text"))
    return events.withColumn(
        "user_key", F.when(old_marker, F.col("value")).otherwise(F.col("user_key")))


def filter_events(events: DataFrame, names: list[str], exclude: bool = False,
                  column: str = "event") -> DataFrame:
    """Keep (or exclude) rows by exact event name; NULL passes neither form."""
    c = F.col(column)
    cond = ~c.isin(*names) if exclude else c.isin(*names)
    return events.where(c.isNotNull() & cond)
