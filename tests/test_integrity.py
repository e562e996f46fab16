"""Integrity rules on a small built star with known violations (rows invented for the test)."""

import datetime as dt

import pytest

from tripstar.plans import integrity as I
from tripstar.sources.star import Star


@pytest.fixture(scope="module")
def star(spark):
    location = spark.createDataFrame(
        [
            (1, "é" * 100, "1", "1"),          # 100 characters (200 bytes): allowed
            (2, "x" * 101, "2", "2"),          # region one character too long
            (3, None, "3" * 26, "1"),          # latitude too long
            (3, "Dup", "4", "4"),              # id stored twice
            (None, "NoId", "1", "1"),          # NULL id; same pair as id 1
        ],
        "id long, region string, latitude string, longitude string",
    )
    source = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "s" * 256), (4, None)], "id long, source_name string"
    )
    fact = spark.createDataFrame(
        [
            (10, 1, 2, 1, dt.datetime(2020, 1, 1)),
            (10, 1, 2, 1, dt.datetime(2020, 1, 1)),   # a fact stored twice
            (11, 9, 9, 7, None),                      # orphan round trip and unknown source
            (12, None, 2, None, None),                # NULL keys
        ],
        "id long, location_orig_id long, location_dest_id long, datasource_id long, datetime timestamp_ntz",
    )
    return Star(location=location, source=source, fact=fact)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_not_null(star):
    assert _rows(I.check_not_null(star)) == _rows_of([
        ("location_dim", "id", None),
        ("trip_fact", "datasource_id", 12),
        ("trip_fact", "location_orig_id", 12),
    ])


def _rows_of(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_max_length_counts_characters(star):
    assert _rows(I.check_max_length(star)) == _rows_of([
        ("location_dim", "latitude", 3, 26),
        ("location_dim", "region", 2, 101),
        ("source_dim", "source_name", 3, 256),
    ])


def test_primary_key(star):
    assert _rows(I.check_primary_key(star)) == _rows_of([
        ("location_dim", None, 1), ("location_dim", 3, 2), ("trip_fact", 10, 2),
    ])


def test_foreign_keys(star):
    assert _rows(I.check_foreign_keys(star)) == _rows_of([
        (11, "datasource_id", 7), (11, "location_dest_id", 9), (11, "location_orig_id", 9),
    ])


def test_summary(star):
    got = {(r.rule, r.table_name): r.violations for r in I.star_integrity(star).collect()}
    assert got == {
        ("not_null", "location_dim"): 1, ("not_null", "source_dim"): 0, ("not_null", "trip_fact"): 2,
        ("max_length", "location_dim"): 2, ("max_length", "source_dim"): 1,
        ("primary_key", "location_dim"): 2, ("primary_key", "source_dim"): 0, ("primary_key", "trip_fact"): 1,
        ("foreign_key", "trip_fact"): 3,
        ("natural_key", "location_dim"): 1, ("natural_key", "source_dim"): 1,
    }


def test_cascade_delete(star):
    kept = I.cascade_delete(star, location_ids=[2], source_ids=[7])
    assert sorted(r.id for r in kept.fact.collect()) == []
    kept = I.cascade_delete(star, location_ids=[], source_ids=[1])
    # NULL source ids match nothing; the orphan fact stays.
    assert sorted(r.id for r in kept.fact.collect()) == [11, 12]
    assert sorted(r.id for r in kept.source.collect()) == [2, 3, 4]
