"""Scalar functions: point text, time text and calendar attributes on small built rows."""

import datetime as dt

import pytest

from tripstar.functions import day_name, day_of_week, iso_week, month_name, parse_timestamp, point_parts, quarter_name

POINT_CASES = [
    ("POINT (1.50 -2)", "1.50", "-2"),
    ("SRID=4326;POINT (1 2)", "1", "2"),
    ("POINT (1.2.3 --)", "1.2.3", "--"),
    ("POINT (11.20418830157734 51.33702561843927)", "11.20418830157734", "51.33702561843927"),
    ("POINT(1 2)", None, None),
    ("point (1 2)", None, None),
    ("POINT (+1 2)", None, None),
    ("POINT (1e3 2)", None, None),
    ("POINT (1 2 3)", None, None),
    ("POINT EMPTY", None, None),
    ("", None, None),
    (None, None, None),
]


def test_point_parts(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in POINT_CASES], "c string")
    lon, lat = point_parts("c")
    got = [(r.lon, r.lat) for r in df.select(lon.alias("lon"), lat.alias("lat")).collect()]
    assert got == [(lon_, lat_) for _, lon_, lat_ in POINT_CASES]


TIME_CASES = [
    ("2020-01-02 03:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)),
    ("2020-1-2 3:04:05", dt.datetime(2020, 1, 2, 3, 4, 5)),
    ("2021-3-4 6:05:09", dt.datetime(2021, 3, 4, 6, 5, 9)),
    ("2020-03-08 02:30:00", dt.datetime(2020, 3, 8, 2, 30, 0)),
    ("1970-01-01 00:00:00", dt.datetime(1970, 1, 1)),
    ("2027-06-01 12:00:00", dt.datetime(2027, 6, 1, 12)),
    ("2020-01-02", None),
    ("2020-01-02T03:04:05", None),
    ("2020-01-02 03:04:05.5", None),
    ("01/02/2020 03:04", None),
    ("2020-02-30 00:00:00", None),
    ("2022-02-30 10:00:00", None),
    ("2020-01-02 24:00:00", None),
    ("2020-01-02 23:59:60", None),
    ("2020-01-02 03:04:05+02:00", None),
    (" 2020-01-02 03:04:05", None),
    ("not-a-date", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_parse_timestamp_ignores_session_zone(spark, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(c,) for c, _ in TIME_CASES], "c string")
        got = [r.t for r in df.select(parse_timestamp("c").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [e for _, e in TIME_CASES]


CALENDAR_CASES = [
    # date, ISO week, Sunday-based weekday, day name, month name, quarter name
    (dt.date(2010, 1, 1), 53, 5, "Friday   ", "January  ", "Q1"),
    (dt.date(2018, 5, 27), 21, 0, "Sunday   ", "May      ", "Q2"),
    (dt.date(2021, 1, 3), 53, 0, "Sunday   ", "January  ", "Q1"),
    (dt.date(2020, 9, 2), 36, 3, "Wednesday", "September", "Q3"),
    (dt.date(2024, 12, 31), 1, 2, "Tuesday  ", "December ", "Q4"),
]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES] + [(None,)], "d date")
    got = df.select(
        iso_week("d"), day_of_week("d"), day_name("d"), month_name("d"), quarter_name("d")
    ).collect()
    assert [tuple(r) for r in got[:-1]] == [c[1:] for c in CALENDAR_CASES]
    assert tuple(got[-1]) == (None, None, None, None, None)
