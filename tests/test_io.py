"""Sources and sinks: log offsets, CSV round trips, the day store, ordering."""

import datetime as dt

from pyspark.sql import functions as F

from eventide import schema
from eventide.operators import layout
from eventide.operators.ordering import with_position
from eventide.sources import csv
from eventide.sources.tables import shipped_events

LINE_SCHEMA = "line_id long, landed_ts timestamp, host_name string, file_path string, line_no long, text string"


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up values for the test: separators, quotes, escapes, line breaks, spaces.
    awkward = ['a,b', 'say "hi"', 'back\\slash', 'line1\nline2', 'cr\r\nlf', ' padded ',
               'Zoë Ångström', '', None, '""', '\\"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(awkward)], "id long, v string")
    csv.export_csv(df.select(F.col("id").cast("string"), "v"), str(tmp_path / "out"),
                   headers=["row.id", "json.data.value"])
    back = csv.import_csv(spark, str(tmp_path / "out"))
    assert back.columns == ["row.id", "json.data.value"]
    got = {int(r[0]): r[1] for r in back.collect()}
    want = {i: (v if v != "" else None) for i, v in enumerate(awkward)}
    assert got == want


def test_combine_extracts_aligns_by_name(spark, tmp_path, small_tables):
    flat = layout.flatten_events(shipped_events(spark, small_tables))
    first = flat.where(F.col("type") == "log")
    second = flat.where(F.col("type") == "tcp")
    keep = [c for c in schema.EXTRACT_COLUMNS if c not in ("source", "byte_offset")]
    csv.export_extract(first, str(tmp_path / "a"))
    csv.export_extract(second.select(*reversed(keep)), str(tmp_path / "b"))
    combined = csv.combine_extracts(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    assert combined.columns == schema.EXTRACT_COLUMNS
    assert combined.count() == flat.count()
    assert combined.where(F.col("at_timestamp") == "@timestamp").count() == 0
    tcp = combined.where(F.col("type") == "tcp")
    assert tcp.where(F.col("source").isNotNull()).count() == 0
    assert tcp.count() == second.count()


def test_positions_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(7)
    out = with_position(df, [F.col("v").asc()]).collect()
    assert [r["pos"] for r in out] == list(range(1, 5001))
    assert [r["v"] for r in out] == list(range(5000))


def test_drop_fields(spark):
    df = spark.createDataFrame([(1, "s", {"level": "x", "event": "e"})],
                               "doc_id long, source string, json struct<level:string,event:string>")
    out = layout.drop_fields(df, ["source", "json.level", "nope", "json.nope"])
    assert out.columns == ["doc_id", "json"]
    assert out.schema["json"].dataType.names == ["event"]


def test_a_compressed_extract_reads_back_the_same(spark, tmp_path):
    rows = spark.createDataFrame([("1", 'a "b",\nc'), ("2", None)], "id string, v string")
    csv.export_csv(rows, f"{tmp_path}/packed", compression="gzip")
    assert list(tmp_path.glob("packed/*.csv.gz")) and not list(tmp_path.glob("packed/*.csv"))
    assert sorted(csv.import_csv(spark, f"{tmp_path}/packed").collect()) == sorted(rows.collect())


def test_a_large_extract_is_written_as_small_files(spark, tmp_path):
    csv.export_csv(spark.range(0, 450_000, 1, 1), f"{tmp_path}/extract")
    assert len(list(tmp_path.glob("extract/*.csv"))) == 3
    assert csv.import_csv(spark, f"{tmp_path}/extract").count() == 450_000
