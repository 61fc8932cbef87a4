"""Column builders: calendar labels, distance, box and text conversion."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from standcast.functions.geo import haversine_km, in_box
from standcast.functions.text import convert, is_valid_json
from standcast.functions.timebands import day_of_week, hour_of_day, is_weekend, time_band
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType


def test_time_bands(spark):
    hours = [0, 6, 7, 9, 10, 16, 17, 20, 21, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(time_band("h")).collect()]
    assert got == [4, 4, 0, 0, 1, 1, 2, 2, 3, 3, 4]


def test_weekday_and_weekend(spark):
    days = [datetime(2024, 1, d, 12, tzinfo=timezone.utc) for d in (5, 6, 7, 8)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp")
    rows = df.select(day_of_week("ts").alias("d")).select("d", is_weekend("d")).collect()
    assert [tuple(r) for r in rows] == [(4, 0), (5, 1), (6, 1), (0, 0)]


def test_seoul_wall_clock(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 28, 17, tzinfo=timezone.utc),)], "ts timestamp")
    utc = df.select(day_of_week("ts"), time_band(hour_of_day("ts"))).first()
    seoul = df.select(day_of_week("ts", "Asia/Seoul"),
                      time_band(hour_of_day("ts", "Asia/Seoul"))).first()
    assert tuple(utc) == (6, 2)
    assert tuple(seoul) == (0, 4)


def test_haversine(spark):
    rows = [(37.5, 127.0, 37.5, 127.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, 180.0),
            (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert got[2] == pytest.approx(20015.086796, abs=1e-6)
    assert got[3] is None


def test_box_bounds(spark):
    rows = [(37.4, 126.8), (37.7, 127.2), (37.3999, 127.0), (None, 127.0), (float("nan"), 127.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(in_box("lat", "lon")).collect()] == [True, True, False, False,
                                                                        False]


def _conv(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    value, ok = convert(F.col("s"), dtype)
    return [tuple(r) for r in df.select(value, ok).collect()]


def test_integer_text(spark):
    got = _conv(spark, ["12400.0", "-3", "+5", "NA", "", "<NA>", "12.5", "1e3", "99999999999"],
                IntegerType())
    assert got == [(12400, True), (-3, True), (5, True), (None, True), (None, True), (None, True),
                   (None, False), (None, False), (None, False)]
    assert _conv(spark, ["9223372036854775807", "9223372036854775808"], LongType()) == [
        (9223372036854775807, True), (None, False)]


def test_double_text(spark):
    assert _conv(spark, ["37.5", "-1", ".5", "nan", "abc"], DoubleType()) == [
        (37.5, True), (-1.0, True), (0.5, True), (None, True), (None, False)]


def test_time_text(spark):
    got = _conv(spark, ["2026-06-30 08:15:02", "2026-06-30T17:15:02.123456+09:00",
                        "2026-06-30T08:15:02.123Z", "2026-06-30 08:15:02.123456+00:00",
                        "2026-13-30 08:15:02", "30/06/2026", "None"], TimestampType())
    base = datetime(2026, 6, 30, 8, 15, 2)
    assert got[0] == (base, True)
    assert got[1] == (base.replace(microsecond=123456), True)
    assert got[2] == (base.replace(microsecond=123000), True)
    assert got[3] == (base.replace(microsecond=123456), True)
    assert got[4] == (None, False) and got[5] == (None, False) and got[6] == (None, True)


def test_json_validity(spark):
    values = ['{"points": [[37.5, 127.0]]}', '{"points": [[37.5, 12', "[1, 2]", "123",
              '{"a": 1} trailing', "{bad}"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(is_valid_json("s")).collect()] == [True, False, True, True,
                                                                      False, False]
