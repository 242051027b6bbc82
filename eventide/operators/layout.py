"""Views of the stored, nested documents as flat columns.

* :func:`document_layout` keeps stored values and types, one column per leaf.
* :func:`flatten_events` is the all-text extract layout, with arrays split
  into indexed columns, as written to CSV.
* :func:`drop_fields` removes top-level and nested fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schema
from eventide.functions import whole_json


def leaf(path: str) -> Column:
    """Column of a dotted leaf path of the nested document."""
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def is_json_array(text: Column) -> Column:
    """True when the text as a whole is a JSON array."""
    return F.when(text.rlike(r"^\s*\["), whole_json(text).isNotNull()).otherwise(False)


def value_scalar(value: Column) -> Column:
    """``value`` when it is a scalar; NULL when it holds a JSON array."""
    return F.when(~is_json_array(value) | value.isNull(), value)


def value_first(value: Column) -> Column:
    """First element of a ``value`` holding a JSON array, numbers as spelled; else NULL."""
    number = F.regexp_extract(value, r"^\s*\[\s*(-?[0-9][0-9.eE+-]*)\s*[,\]]", 1)
    first = F.coalesce(F.nullif(number, F.lit("")), F.get(F.from_json(value, "array<string>"), 0))
    return F.when(is_json_array(value), first)


def has_path(df_schema, path: str) -> bool:
    """Does the (nested) schema hold the dotted path?"""
    current = df_schema
    for p in path.split("."):
        names = getattr(current, "names", None)
        if names is None or p not in names:
            return False
        current = current[p].dataType
    return True


ENVELOPE_TYPES = {"doc_id": "bigint", "ingest_ts": "timestamp", "source": "string",
                  "byte_offset": "bigint", "input_type": "string"}


def document_layout(docs: DataFrame, present_only: bool = False) -> DataFrame:
    """Stored documents with one column per leaf, values unchanged.

    The modifier list becomes compact JSON array text; ``value`` stays as
    stored, JSON-array text included. A NULL struct gives NULL leaves. A
    field the input lacks (a store day that never saw it) is NULL, or left
    out with ``present_only``.
    """
    cols = []
    for c in schema.DOCUMENT_ENVELOPE:
        if c in docs.columns:
            cols.append(F.col(c))
        elif not present_only:
            cols.append(F.lit(None).cast(ENVELOPE_TYPES[c]).alias(c))
    for path in schema.DOCUMENT_LEAF_PATHS:
        if has_path(docs.schema, path):
            c = leaf(path)
            if path == "json.data.modifierKeys":
                c = F.to_json(c)
        elif present_only:
            continue
        else:
            c = F.lit(None)
        cols.append(c.cast("string").alias(schema.flat_name(path)))
    return docs.select(*cols)


def flatten_events(docs: DataFrame) -> DataFrame:
    """Stored documents as flat all-text rows, one dotted leaf per column.

    ``at_timestamp`` is the ingest time as yyyy-MM-ddTHH:mm:ss.SSSZ (UTC).
    Modifier keys become ``json_data_modifier_keys_0..3``. A ``value`` that
    holds a JSON array moves its first element to ``json_data_value_0``.
    NULL stays NULL and empty text stays empty.
    """
    value = leaf("json.data.value")
    cols = []
    for path in schema.EXTRACT_PATHS:
        if path == "@timestamp":
            c = F.date_format("ingest_ts", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        elif path == "offset":
            c = F.col("byte_offset").cast("string")
        elif path == "type":
            c = F.col("input_type")
        elif path.startswith("json.data.modifierKeys."):
            c = F.get(leaf("json.data.modifierKeys"), int(path.rsplit(".", 1)[1]))
        elif path == "json.data.value":
            c = value_scalar(value)
        elif path == "json.data.value.0":
            c = value_first(value)
        else:
            c = leaf(path)
        cols.append(c.cast("string").alias(schema.flat_name(path)))
    return docs.select(*cols)


def documents_of_extract(flat: DataFrame) -> DataFrame:
    """Rows of a flat extract as nested documents, the reverse of :func:`flatten_events`.

    An extract has no ``doc_id``, and of an array in ``value`` only the first element.
    """
    def text(path: str) -> Column:
        return F.col(schema.flat_name(path))

    def fields(prefix: str, names: list[str]) -> list[Column]:
        out = []
        for name in names:
            c = text(f"{prefix}.{name}") if name != "modifierKeys" else F.array(
                *[text(f"{prefix}.{name}.{i}") for i in range(schema.MODIFIER_SLOTS)])
            if name == "value":
                first = text(f"{prefix}.value.0")
                c = F.coalesce(c, F.when(first.isNotNull(), F.to_json(F.array(first))))
            out.append(c.alias(name))
        return out

    data = fields("json.data", schema.DATA_LEAVES) + [
        F.struct(*fields("json.data.error", schema.ERROR_LEAVES)).alias("error")]
    return flat.select(
        F.try_to_timestamp("at_timestamp").alias("ingest_ts"), "source",
        F.col("byte_offset").try_cast("bigint").alias("byte_offset"), F.col("type").alias("input_type"),
        F.struct(*fields("beat", schema.BEAT_LEAVES)).alias("beat"),
        F.struct(*fields("json", schema.HEADER_LEAVES), F.struct(*data).alias("data")).alias("json"))


DEFAULT_DROPPED = ["source", "prospector", "input", "host", "json.level"]


def drop_fields(docs: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Remove top-level and nested fields; paths that do not exist are ignored.

    Works on nested documents: a top-level name drops the column (a struct
    with all its leaves), a dotted path drops the nested field.
    """
    paths = DEFAULT_DROPPED if paths is None else paths
    out = docs
    for path in paths:
        parts = path.split(".")
        if len(parts) == 1:
            if parts[0] in out.columns:
                out = out.drop(parts[0])
            continue
        if not has_path(out.schema, path):
            continue
        top = parts[0]
        out = out.withColumn(top, F.col(top).dropFields(".".join(parts[1:])))
    return out

