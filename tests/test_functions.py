"""Golden cases of the scalar column functions."""

import pytest
from pyspark.sql import functions as F

from eventide import functions as X


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_epoch_time(spark):
    texts = ["2018-07-01T03:00:00.250Z", "2018-07-01T05:00:00.250+02:00", "junk", "", None,
             "2024-13-45T25:61:00.000Z", "2024-02-30T00:00:00Z", "2018-07-01T03:00:00Z",
             "2018-07-01T03:00:00.123456789Z", "2018-06-30T19:00:00.2-08:00",
             "Invalid Date", "2018-07-01 03:00:00Z"]
    got = values(spark, [(t,) for t in texts], "t string", X.epoch_time("t"))
    assert got == [1530414000250, 1530414000250, None, None, None, None, None,
                   1530414000000, 1530414000123, 1530414000200, None, None]


def test_epoch_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = values(spark, [("2018-07-01T03:00:00.250Z",)], "t string", X.epoch_time("t"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1530414000250]


def test_modifier_keys(spark):
    rows = [([],), (["A"],), (["A", None, "C"],), ([None, "B"],), (["A", "B", "C", "D"],),
            (None,), (["ctrl", "Shift"],)]
    got = values(spark, rows, "k array<string>", X.modifier_keys("k"))
    assert got == [None, "A", "A,C", None, "A,B,C", None, "ctrl,Shift"]


def test_schema_version(spark):
    rows = [("5.4.1", "0.3.0"), ("6.4.2", None), (None, "0.3.0"), ("6.4.2", ""), ("6.8.3", "0.10.0")]
    got = values(spark, rows, "s string, d string", X.schema_version("s", "d"))
    assert got == ["0.1.0", "0.2.0", "0.3.0", "0.2.0", "0.10.0"]


def test_parse_long(spark):
    rows = [("12",), ("12.0",), ("12.5",), ("x",), ("NaN",), ("n/a",), ("",), (None,),
            (" 7 ",), ("-3",), ("+4.000",), ("9223372036854775807",), ("9223372036854775808",),
            ("1e3",)]
    got = values(spark, rows, "v string", X.parse_long("v"))
    assert got == [12, 12, None, None, None, None, None, None, 7, -3, 4,
                   9223372036854775807, None, None]


def test_version_below_text_and_natural(spark):
    rows = [("0.10.0",), ("0.2.0",), ("0.3.0",), ("0.3",), ("0.3.0.1",), ("x.y",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(X.version_below("v", "0.3.0", "text"),
                    X.version_below("v", "0.3.0", "natural")).collect()
    assert [tuple(r) for r in got] == [(True, False), (True, True), (False, False),
                                       (True, True), (False, False), (False, None), (None, None)]


def test_version_sort_key_orders_naturally(spark):
    versions = ["0.9.2", "0.10.0", "0.10", "1.0", "0.010.0", "10.0", "2.0.0.0"]
    df = spark.createDataFrame([(v,) for v in versions], "v string")
    ordered = [r[0] for r in df.orderBy(X.version_sort_key("v"), "v").collect()]
    assert ordered == ["0.9.2", "0.10", "0.010.0", "0.10.0", "1.0", "2.0.0.0", "10.0"]
    desc = [r[0] for r in df.orderBy(X.descending_text_key(X.version_sort_key("v")), "v").collect()]
    assert desc == ["10.0", "2.0.0.0", "1.0", "0.010.0", "0.10.0", "0.10", "0.9.2"]


def test_local_time_and_day_label(spark):
    df = spark.createDataFrame([(1530414000250, "2024-03-01 23:59:59")], "ms long, ts string")
    row = df.select(X.local_time("ms"), X.day_label(F.to_timestamp("ts"))).first()
    assert tuple(row) == ("2018-06-30 19:00:00", "2024.03.01")


@pytest.mark.parametrize("diff,expected", [(10500, 11), (-2500, -3), (2500, 3), (2499, 2),
                                           (0, 0), (-499, 0), (5000, 5)])
def test_rounding_is_half_away_from_zero(spark, diff, expected):
    got = values(spark, [(0, diff)], "a long, b long", X.elapsed_seconds("a", "b", rounded=True))
    assert got == [expected]


def test_event_key_has_no_concatenation_ambiguity(spark):
    rows = [("f", 1, "23", 1), ("f", 12, "3", 2), ("f", 1, "23", 3), (None, None, "23", 4),
            (None, None, "23", 5)]
    df = spark.createDataFrame(rows, "s string, o long, i string, d long")
    keys = [r[0] for r in df.select(X.event_key("s", "o", "i", "d")).collect()]
    assert keys[0] != keys[1] and keys[0] == keys[2]
    assert keys[3] != keys[4]


def test_blank_to_null(spark):
    got = values(spark, [("",), (" ",), (None,), ("a",)], "v string", X.blank_to_null("v"))
    assert got == [None, " ", None, "a"]
