"""Result order of the sorted answers, on a small built star with NULLs and ties.

The star rows are invented for the test.
"""

import datetime as dt

import pytest

from tripstar.plans import analytics as A
from tripstar.sources.star import Star

T = dt.datetime


@pytest.fixture(scope="module")
def star(spark):
    location = spark.createDataFrame(
        [(1, "beta", "1", "1"), (2, "Alpha", "2", "2"), (3, None, "3", "3"), (4, "Zélande", "4", "4"),
         (5, "Varnholt", "5", "5"), (6, "Alpha", "6", "6")],
        "id long, region string, latitude string, longitude string",
    )
    source = spark.createDataFrame([(1, "cheap_mobile"), (2, "other")], "id long, source_name string")
    fact = spark.createDataFrame(
        [
            (1, 1, 2, 1, T(2020, 1, 1, 8)),
            (2, 3, 4, 1, None),
            (3, 5, 6, 1, T(2020, 1, 3, 8)),
            (4, 6, 6, 2, T(2020, 1, 3, 8)),
            (5, 2, 5, None, T(2020, 1, 3, 8)),
            (6, 2, 4, 2, T(2020, 1, 2, 8)),
        ],
        "id long, location_orig_id long, location_dest_id long, datasource_id long, datetime timestamp_ntz",
    )
    return Star(location=location, source=source, fact=fact)


def test_regions_for_datasource_code_point_order_null_last(star):
    assert [r.region for r in A.regions_for_datasource(star).collect()] == ["Alpha", "Varnholt", "Zélande", "beta", None]


def test_sort_regions_asc(star):
    assert [(r.position, r.region) for r in A.sort_regions_asc(star).collect()] == [
        (1, "Alpha"), (2, "Varnholt"), (3, "Zélande"), (4, "beta"), (5, None)
    ]


def test_top_regions_and_newest_first(star):
    assert [tuple(r) for r in A.top_regions(star, 2).collect()] == [(1, "Alpha", 5), (2, "Varnholt", 2)]
    rows = [(r.position, r.fact_id, r.datasource_id, r.region) for r in A.sort_trips_desc(star).collect()]
    assert rows == [
        (1, 3, 1, "Alpha"), (2, 4, 2, "Alpha"), (3, 5, None, "Alpha"),
        (4, 3, 1, "Varnholt"), (5, 5, None, "Varnholt"),
        (6, 6, 2, "Alpha"), (7, 1, 1, "Alpha"),
    ]


def test_latest_answers_break_ties_by_region_then_source(star):
    assert [tuple(r) for r in A.latest_datasource_top_regions(star).collect()] == [
        ("cheap_mobile", 1, "Alpha", dt.date(2020, 1, 3))
    ]
    assert sorted(tuple(r) for r in A.latest_datasource_per_region(star).collect()) == [
        ("cheap_mobile", 1, "Alpha", dt.date(2020, 1, 3)),
        ("cheap_mobile", 1, "Varnholt", dt.date(2020, 1, 3)),
    ]


def test_name_stored_twice_fails_the_lookup(spark):
    from tripstar.jobs.common import given_star
    from tests.helpers import data_dir

    stored = given_star(spark, data_dir("sf0.001"))
    assert stored.source.where("source_name = 'scoot_now'").count() == 2
    for job in (A.filter_scalar_subquery, A.regions_for_datasource):
        with pytest.raises(Exception):
            job(stored, "scoot_now").collect()
    assert A.filter_scalar_subquery(stored, "no such source").count() == 0
    assert A.regions_for_datasource(stored, "no such source").count() == 0
