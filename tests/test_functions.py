"""Scalar expressions: clocks, seasons, local dates, lenient numbers, text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions.json import TEXT_MAP, lenient_long, one_value
from courtside.functions.text import lower, strip_ws
from courtside.functions.time import (
    clock_display,
    clock_seconds,
    local_date,
    period_seconds,
    season_label,
    season_label_py,
)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("clock,want", [
    ("PT11M58.50S", 718.5), ("PT45S", 0.0), (None, 0.0), ("", 0.0), ("PT00M05.00S", 5.0),
    ("xxPT1M2SPT9M9S", 62.0),
])
def test_clock_seconds(spark, clock, want):
    assert _one(spark, clock_seconds, clock) == want


@pytest.mark.parametrize("clock,want", [
    ("PT11M58.50S", "11:58"), ("PT5M3.2S", "05:3."), ("PT45S", "45"), ("7:10", "7:10"),
    (None, "00:00"), ("PT123M4S", "123:4"),
])
def test_clock_display(spark, clock, want):
    assert _one(spark, clock_display, clock) == want


def test_period_seconds(spark):
    df = spark.createDataFrame([(1,), (4,), (5,), (7,)], "p bigint")
    assert [r[0] for r in df.select(period_seconds(F.col("p"))).collect()] == [720, 720, 300, 300]


@pytest.mark.parametrize("day,start,want", [
    (dt.date(2024, 8, 15), 10, "2023-24"), (dt.date(2024, 8, 15), 7, "2024-25"),
    (dt.date(2024, 2, 5), 7, "2023-24"), (dt.date(1999, 10, 1), 10, "1999-00"),
])
def test_season_label(spark, day, start, want):
    assert _one(spark, lambda c: season_label(c, start), day, "date") == want
    assert season_label_py(day, start) == want


@pytest.mark.parametrize("text,want", [
    ("2024-02-02T00:40:11.5Z", dt.date(2024, 2, 1)), ("2024-07-01T03:59:59Z", dt.date(2024, 6, 30)),
    ("2024-07-01T04:00:00Z", dt.date(2024, 7, 1)), ("x", None), ("", None), (None, None),
])
def test_local_date(spark, text, want):
    assert _one(spark, local_date, text) == want


def test_local_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert _one(spark, local_date, "2024-02-02T00:40:11.5Z") == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text,want", [
    ("4", 4), ("true", 1), ("false", 0), ("abc", None), ("25.0", 25), (" 7 ", 7), (None, None),
    ("-3", -3), ("2.9", 2),
])
def test_lenient_long(spark, text, want):
    assert _one(spark, lenient_long, text) == want


@pytest.mark.parametrize("text,want", [
    ("  Gorvi Comets \t", "Gorvi Comets"), ("  x  ", "x"), ("   ", ""), (None, None),
])
def test_strip_ws(spark, text, want):
    assert _one(spark, strip_ws, text) == want


def test_one_value_takes_nothing_behind_the_object(spark):
    # Deliberately broken texts: the second and third close or extend the list that holds the value.
    texts = ['{"a": 1}', '{"a": 1}] x', '{"a": 1}, {"b": 2}', '{"a": 1} x', '{"a": 1}}', "[1]", "null", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in rows.select("i", one_value(F.col("t"), TEXT_MAP).alias("v")).collect()}
    assert got == {0: {"a": "1"}} | dict.fromkeys(range(1, len(texts)))


def test_lower_case_of_any_text(spark):
    texts = ["2PT", "Made", "ÉQUIPE Local", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(rows.select("i", lower(F.col("t"))).collect())
    assert got == {i: t if t is None else t.lower() for i, t in enumerate(texts)}
