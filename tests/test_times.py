"""Parsing sent times into UTC wall-clock values, and rendering them."""

from __future__ import annotations

import datetime as dt

import pytest

from vecsift.functions.times import format_time, parse_time, time_is_invalid

CASES = [
    ("1710412200", "2024-03-14T10:30:00", False),
    ("1710412200.5", "2024-03-14T10:30:00.500000", False),
    ("-1", "1969-12-31T23:59:59", False),
    ("2024-03-14T10:30:00+02:00", "2024-03-14T08:30:00", False),
    ("2024-03-14 10:30:00", "2024-03-14T10:30:00", False),
    ("2024-03-14T10:30:00Z", "2024-03-14T10:30:00", False),
    ("2024-03-14T10:30:00.123456-05:30", "2024-03-14T16:00:00.123456", False),
    ("0", None, False),
    ("", None, False),
    (None, None, False),
    ("NaT", None, True),
    ("yesterday", None, True),
    ("2024-13-40T10:30:00", None, True),
    ("99999999999999999999999999999999999", None, True),
    ("253402300800", None, True),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_parse_and_format(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
        got = df.select(format_time(parse_time("raw")).alias("t"), time_is_invalid("raw").alias("bad")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["t"] for r in got] == [c[1] for c in CASES]
    assert [bool(r["bad"]) for r in got] == [c[2] for c in CASES]


def test_format_keeps_micros_only_when_nonzero(spark):
    rows = [(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 7),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(format_time("t")).collect()] == [
        "2024-01-02T03:04:05", "2024-01-02T03:04:05.000007", None,
    ]


def test_format_ignores_session_zone_gaps(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 250),)], "t timestamp_ntz")
        got = df.select(format_time("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2024-03-10T02:30:00.000250"
