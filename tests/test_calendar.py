"""The calendar dimension: span, ids and derived columns on chosen days."""

import datetime as dt

from tripstar.plans.calendar import build_dim_time, calendar_span, date_series, insert_rows
from tripstar.schemas import DIM_TIME, TIME_COLUMNS


def _facts(spark, times):
    return spark.createDataFrame([(t,) for t in times], "datetime timestamp_ntz")


def test_default_span_rows(spark):
    facts = _facts(spark, [dt.datetime(2018, 5, 27, 23, 59, 59), None])
    cal = build_dim_time(calendar_span(facts))
    assert cal.columns == TIME_COLUMNS
    assert cal.count() == 5479
    rows = {r.time_id: r for r in cal.where("time_id IN (1, 3069, 5479)").collect()}
    picked = [
        (r.time_id, r.full_date, r.year, r.week_of_year, r.day_of_week, r.day_name, r.month_name, r.quarter_name)
        for r in (rows[1], rows[3069], rows[5479])
    ]
    assert picked == [
        (1, dt.date(2010, 1, 1), 2010, 53, 5, "Friday   ", "January  ", "Q1"),
        (3069, dt.date(2018, 5, 27), 2018, 21, 0, "Sunday   ", "May      ", "Q2"),
        (5479, dt.date(2024, 12, 31), 2024, 1, 2, "Tuesday  ", "December ", "Q4"),
    ]
    assert all(r.fiscal_year is None and r.fiscal_quarter is None for r in rows.values())


def test_span_widens_to_trip_dates(spark):
    facts = _facts(spark, [dt.datetime(2009, 12, 30, 8), dt.datetime(2025, 1, 2, 9)])
    series = date_series(calendar_span(facts)).orderBy("pos").collect()
    assert (series[0].pos, series[0].full_date) == (1, dt.date(2009, 12, 30))
    assert series[-1].full_date == dt.date(2025, 1, 2)
    assert len(series) == 5479 + 4
    leap = [r for r in series if r.full_date == dt.date(2020, 2, 29)]
    assert len(leap) == 1


def test_insert_continues_ids_and_nulls_omitted_columns(spark):
    facts = _facts(spark, [])
    span = calendar_span(facts)
    target = spark.createDataFrame([], DIM_TIME)
    first = insert_rows(target, span)
    second = insert_rows(first, span)
    ids = sorted(r.time_id for r in second.select("time_id").collect())
    assert ids[0] == 5480 and ids[-1] == 2 * 5479
    assert second.columns == TIME_COLUMNS
