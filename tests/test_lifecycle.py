"""Salvaged batches and archived trips: what a star holds afterwards."""

import datetime as dt

from pyspark.sql import functions as F

from tripstar.jobs.common import deliveries, lines, warehouse_over
from tripstar.plans.lifecycle import expire_trips, salvage_batches
from tripstar.sources.star import Star
from tripstar.sources.warehouse import Warehouse


def _counts(star):
    return star.location.count(), star.source.count(), star.fact.count()


def test_salvaged_lines_are_facts_or_in_quarantine(spark, sf0001):
    wh = warehouse_over(spark, sf0001, "salvage-test")
    delivered = lines(spark, sf0001), deliveries(spark, sf0001)
    wh.load(*delivered)
    before = wh.star().fact.count()
    rows = salvage_batches(wh, *delivered).collect()
    good = [r for r in rows if not r.reasons]
    aside = spark.read.parquet(wh.side_path("quarantined_lines", wh.last_commit().load_id))
    assert good and len(good) < len(rows)
    assert all((r.fact_id is None) == bool(r.reasons) for r in rows)
    assert wh.star().fact.count() == before + len(good)
    assert aside.count() == len(rows) - len(good)

    after = _counts(wh.star())
    assert salvage_batches(wh, *delivered).isEmpty()
    wh.load(*delivered)
    assert _counts(wh.star()) == after


def test_expired_rows_move_to_the_archive_once(spark, sf0001):
    wh = warehouse_over(spark, sf0001, "expire-test")
    delivered = lines(spark, sf0001), deliveries(spark, sf0001)
    wh.load(*delivered)
    before, last = _counts(wh.star()), wh.last_commit()
    assert not expire_trips(wh, dt.date(2021, 1, 1)).isEmpty()
    version, after = wh.last_commit(), _counts(wh.star())
    archived = [
        spark.read.parquet(wh.side_path(f"expired_{t}", version.load_id)).count()
        for t in ("dim_location", "dim_datasource", "fact_trips")
    ]
    assert [b - a for b, a in zip(before, after, strict=True)] == archived
    assert version.last_fact_id == last.last_fact_id and version.last_location_id == last.last_location_id
    assert expire_trips(wh, dt.date(2021, 1, 1)).isEmpty()
    wh.load(*delivered)
    assert _counts(wh.star()) == after


def test_locations_are_moved_about_once_when_trips_expire(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def note(region):
        seen.add(1)
        return region

    # Invented star: trip 1 is old and alone uses location 1; nothing uses location 4.
    location = spark.createDataFrame([(n, "A", str(n), "1") for n in range(1, 5)], "id long, region string, latitude string, longitude string")
    fact = spark.createDataFrame(
        [(1, 1, 2, 1, dt.datetime(2020, 5, 1)), (2, 2, 3, 1, dt.datetime(2022, 5, 1))],
        "id long, location_orig_id long, location_dest_id long, datasource_id long, datetime timestamp_ntz",
    )
    counted = location.withColumn("region", F.udf(note, "string").asNondeterministic()("region"))
    source = spark.createDataFrame([(1, "s")], "id long, source_name string")
    wh = Warehouse(spark, str(tmp_path / "star"), Star(location=counted, source=source, fact=fact)).create()
    seen.value = 0
    removed = expire_trips(wh, dt.date(2021, 1, 1))
    assert sorted(map(tuple, removed.collect())) == [("dim_location", 1), ("dim_location", 4), ("fact_trips", 1)]
    assert sorted(r.id for r in wh.star().location.collect()) == [2, 3]
    assert seen.value == 4
