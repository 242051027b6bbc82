"""The day-partitioned store, whole JSON texts, other layouts and erased users."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide import schema
from eventide.functions import version_below
from eventide.operators import layout, normalize
from eventide.plans import cleaning
from eventide.plans.cleaning import TELEMETRY_OUTPUT, clean_mapped
from eventide.session import use_utc
from eventide.sources.tables import shipped_events


def test_only_whole_arrays_are_split(spark):
    use_utc(spark)
    cases = {"[1] left": ("[1] left", None), "[1.50]": (None, "1.50"), '["dark","large"]': (None, "dark"), "[]": (None, None),
             "plain": ("plain", None), '{"a":[1]}': ('{"a":[1]}', None)}
    rows = spark.createDataFrame([(t,) for t in cases], "v string")
    got = rows.select("v", layout.value_scalar(F.col("v")), layout.value_first(F.col("v"))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_renamed_fields_clean_alike(spark, small_tables, full_clean, tmp_path):
    docs = shipped_events(spark, small_tables).select(
        "*", F.col("json.installID").alias("device"), F.col("json.data.cores").alias("chips"))
    docs = docs.withColumn("json", F.col("json").dropFields("installID", "level", "data.cores"))
    mapping = schema.default_mapping() | {"install_id": ("device", "string"), "cores": ("chips", "bigint")}
    got = clean_mapped(spark, docs, mapping, str(tmp_path / "out"))
    want = full_clean.telemetry.withColumn("level", F.lit(None).cast("string")).withColumn("cores", F.col("cores").cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.columns == TELEMETRY_OUTPUT


def test_texts_that_miss_their_type_are_named(spark):
    rows = [(1, " 12.0 ", "1.5", "TRUE", "2024-03-01T00:00:00.250Z"), (2, "x", "1e5", "yes", "undefined"),
            (3, "", " ", None, ""), (4, "9" * 30, "-2", " false ", "2024-03-01T01:00:00+01:00")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, c string, d string")
    declared = [("n", "a", "bigint"), ("x", "b", "double"), ("ok", "c", "boolean"), ("at", "d", "timestamp")]
    use_utc(spark)
    got = normalize.conform_and_check(docs, declared)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n": "bigint", "x": "double", "ok": "boolean", "at": "timestamp",
                                "misfits": "string"}
    values = [tuple(r) for r in got.select("n", "x", "ok", F.unix_millis("at"), "misfits").orderBy("doc_id").collect()]
    assert values == [(12, 1.5, True, 1709251200250, None), (None, None, None, None, "n,x,ok,at"),
                      (None, None, None, None, None), (None, -2.0, False, 1709251200000, "n")]
    one = normalize.conform_types(docs, declared[:1])
    assert one.columns == ["doc_id", "n"] and [r["n"] for r in one.orderBy("doc_id").collect()] == [12, None, None, None]


def test_whole_documents_are_not_sorted_to_clean_them(spark, small_tables, capsys):
    use_utc(spark)
    docs = shipped_events(spark, small_tables)
    cleaning.clean_documents(docs, cleaning.TELEMETRY_OUTPUT)[0].explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Window" not in plan.split("ShuffledHashJoin")[0]


def test_documents_that_share_an_id_are_cleaned_once_each(spark, small_tables):
    use_utc(spark)
    docs = shipped_events(spark, small_tables).where("source is not null and byte_offset is not null "
                                                     "and json.installID <> ''")
    count = docs.select("source", "byte_offset", "json.installID").distinct().count()
    same = docs.withColumn("doc_id", F.lit(1).cast("bigint"))  # as if the ids had been lost
    assert cleaning.clean_documents(same.union(same), ["event_key"])[0].distinct().count() == count
    assert cleaning.clean_documents(same.union(same), ["event_key"])[0].count() == count
