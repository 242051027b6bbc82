"""Headed CSV extracts: write, read back as all-text columns, combine.

Values may hold commas, quotes, backslashes, carriage returns, newlines and
leading or trailing white space. Every field is quoted and quotes are doubled
(RFC 4180), white space is never trimmed, and reads use multi-line parsing,
so such values round-trip unchanged. Empty text reads back as NULL. Values with
newlines keep a file from being split between tasks, so files are written small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schema

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "escapeQuotes": "true", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "lineSep": "\n",
    "maxRecordsPerFile": "200000",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "mode": "PERMISSIVE",
}


def export_csv(df: DataFrame, path: str, headers: list[str] | None = None,
               mode: str = "overwrite", compression: str = "none") -> None:
    """Write ``df`` as headed CSV part files under ``path``.

    ``headers`` renames the columns in the header (for example to dotted leaf
    paths). Each part file carries the header, so any subset of parts reads
    back on its own. With ``compression`` "gzip" the files take about a tenth of the space
    and are read back in the same way.
    """
    out = df.toDF(*headers) if headers else df
    out.write.mode(mode).options(**WRITE_OPTIONS, compression=compression).csv(path)


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one extract (files sharing one header) with every column as text."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def export_extract(flat: DataFrame, path: str, compression: str = "none") -> None:
    """Write a flat extract with the dotted leaf paths as header."""
    cols = [c for c in flat.columns]
    export_csv(flat, path, [schema.PATH_OF_EXTRACT_COLUMN.get(c, c) for c in cols], compression=compression)


def from_extract(raw: DataFrame) -> DataFrame:
    """An imported extract in the flat extract layout, aligned by name.

    Header columns are matched by dotted path or by flat name; columns the
    extract lacks are NULL.
    """
    by_flat = {schema.flat_name(h) if h in schema.PATH_OF_EXTRACT_COLUMN.values() else h: h
               for h in raw.columns}
    cols = []
    for c in schema.EXTRACT_COLUMNS:
        h = by_flat.get(c)
        cols.append((F.col(f"`{h}`") if h is not None else F.lit(None)).cast("string").alias(c))
    return raw.select(*cols)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat extract written by :func:`export_extract`."""
    return from_extract(import_csv(spark, path))


def combine_extracts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Concatenate several extracts whose headers differ, aligned by column name.

    Each extract is read with its own header (one read over mixed headers
    would misalign columns silently); nothing is deduplicated.
    """
    if not paths:
        raise ValueError("no extracts to combine")
    parts = [read_extract(spark, p) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
