"""Loading trip files into a star: first writers, ids, reloads, retries, rejections, deletes.

The trips are invented for the test; expectations were worked out by hand.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripstar.plans import analytics as A
from tripstar.plans.ingest import ingest_file
from tripstar.plans.integrity import cascade_delete
from tripstar.plans.loading import batch_offsets, batches_with_copies
from tripstar.sources.warehouse import Warehouse

HEADER = "region,origin_coord,destination_coord,datetime,datasource\n"
BATCH_1 = HEADER + (
    "Alpha,POINT (1.0 1.0),POINT (2.0 2.0),2018-05-01 08:00:00,cheap_mobile\n"
    "Beta,POINT (2.0 2.0),POINT (3.0 3.0),2018-05-02 09:00:00,src_b\n"
    "Beta,POINT (1.0 1.0),POINT (1.0 1.0),2018-05-03 10:00:00,src_b\n"
    "Gamma,POINT (1.00 1.0),POINT (-4.5 -4.5),not-a-date,src_c\n"
    "Alpha,POINT (1.0 1.0),POINT (2.0 2.0),2018-05-01 08:00:00,cheap_mobile\n"
)
INCREMENT = HEADER + "Gamma,POINT (3.0 3.0),POINT (5.0 5.0),2018-05-04 11:00:00,src_d\n"

LOCATIONS_1 = [
    (1, "Alpha", "1.0", "1.0"),
    (2, "Beta", "2.0", "2.0"),
    (3, "Gamma", "1.0", "1.00"),
    (4, "Beta", "3.0", "3.0"),
    (5, "Gamma", "-4.5", "-4.5"),
]
SOURCES_1 = [(1, "cheap_mobile"), (2, "src_b"), (3, "src_c")]
FACTS_1 = [(1, 1, 2, 1), (2, 2, 4, 2), (3, 1, 1, 2), (4, 3, 5, 3), (5, 1, 2, 1)]
T0 = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)


def _file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="tripstar-batch-"), "batch.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def loaded(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripstar-wh-")).create()
    out = ingest_file(wh, _file(BATCH_1), batch_id=101, received_at=T0)
    return wh, out


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _state(wh):
    star = wh.star()
    return (
        _rows(star.location, "id", "region", "latitude", "longitude"),
        _rows(star.source, "id", "source_name"),
        _rows(star.fact, "id", "location_orig_id", "location_dest_id", "datasource_id"),
    )


def test_first_load(loaded):
    wh, out = loaded
    locations, sources, facts = _state(wh)
    assert locations == LOCATIONS_1
    assert sources == SOURCES_1
    assert facts == FACTS_1
    assert wh.star().fact.where(F.col("datetime").isNull()).select("id").collect()[0].id == 4
    report = out.reports.collect()[0]
    assert (report.status, report.rows_read, report.new_sources, report.new_locations, report.facts_added) == (
        "loaded", 5, 3, 5, 5
    )
    assert report.new_source_names == ["cheap_mobile", "src_b", "src_c"]


def test_analyses_after_first_load(loaded):
    wh, _ = loaded
    star = wh.star()
    assert _rows(A.region_counts(star), "region", "trip_count") == [("Alpha", 3), ("Beta", 4), ("Gamma", 2)]
    assert [tuple(r) for r in A.latest_datasource_top_regions(star).collect()] == [
        ("src_b", 2, "Alpha", dt.date(2018, 5, 3))
    ]
    assert [r.region for r in A.regions_for_datasource(star, "src_b").collect()] == ["Alpha", "Beta"]
    assert _rows(A.latest_datasource_per_region(star), "latest_datasource", "datasource_id", "region", "latest_datetime") == [
        ("src_b", 2, "Alpha", dt.date(2018, 5, 3)),
        ("src_b", 2, "Beta", dt.date(2018, 5, 2)),
    ]


def test_increment(loaded):
    wh, _ = loaded
    ingest_file(wh, _file(INCREMENT), batch_id=102, received_at=T0 + dt.timedelta(days=1))
    locations, sources, facts = _state(wh)
    assert locations == LOCATIONS_1 + [(6, "Gamma", "5.0", "5.0")]
    assert sources == SOURCES_1 + [(4, "src_d")]
    assert facts == FACTS_1 + [(6, 4, 6, 4)]
    star = wh.star()
    assert [tuple(r) for r in A.top_regions(star, 2).collect()] == [(1, "Beta", 5), (2, "Alpha", 3)]
    assert [tuple(r) for r in A.latest_datasource_top_regions(star).collect()] == [
        ("src_d", 4, "Beta", dt.date(2018, 5, 4))
    ]


def test_reload_adds_facts_only(loaded):
    wh, _ = loaded
    ingest_file(wh, _file(BATCH_1), batch_id=103, received_at=T0 + dt.timedelta(days=2))
    locations, sources, facts = _state(wh)
    assert locations == LOCATIONS_1 and sources == SOURCES_1
    assert facts == FACTS_1 + [(i + 5, o, d, s) for i, o, d, s in FACTS_1]


def test_retry_changes_nothing(loaded):
    wh, _ = loaded
    out = ingest_file(wh, _file(BATCH_1), batch_id=101, attempt=2, received_at=T0 + dt.timedelta(hours=1))
    assert out.reports.collect()[0].status == "skipped"
    assert _state(wh) == (LOCATIONS_1, SOURCES_1, FACTS_1)


@pytest.mark.parametrize(
    "bad_line",
    [
        "Delta,POINT(6 6),POINT (7 7),2018-05-05 00:00:00,src_e",
        "Delta,POINT (6 6),POINT (7 7),2018-05-05 00:00:00,",
        "Delta,POINT (6.0000000000000000000000001 6),POINT (7 7),2018-05-05 00:00:00,src_e",
    ],
)
def test_rejected_batch_changes_nothing(loaded, bad_line):
    wh, _ = loaded
    text = HEADER + "Delta,POINT (8 8),POINT (9 9),2018-05-05 00:00:00,src_f\n" + bad_line + "\n"
    out = ingest_file(wh, _file(text), batch_id=104, received_at=T0 + dt.timedelta(days=3))
    report = out.reports.collect()[0]
    assert (report.status, report.invalid_rows, report.facts_added) == ("rejected", 1, 0)
    assert [tuple(r) for r in out.invalid.select("line_no").collect()] == [(2,)]
    assert _state(wh) == (LOCATIONS_1, SOURCES_1, FACTS_1)


def test_malformed_file_fails_before_writing(loaded):
    wh, _ = loaded
    text = HEADER + "Delta,POINT (8 8),POINT (9 9),2018-05-05 00:00:00,src_f,sixth\n"
    with pytest.raises(Exception):
        ingest_file(wh, _file(text), batch_id=105, received_at=T0 + dt.timedelta(days=3))
    assert _state(wh) == (LOCATIONS_1, SOURCES_1, FACTS_1)


def test_empty_file(loaded):
    wh, _ = loaded
    ingest_file(wh, _file(HEADER), batch_id=106, received_at=T0 + dt.timedelta(days=4))
    assert _state(wh) == (LOCATIONS_1, SOURCES_1, FACTS_1)


def test_cascade_delete_keeps_ids_issued(loaded):
    wh, _ = loaded
    wh.rewrite(cascade_delete(wh.star(), location_ids=[2]))
    locations, sources, facts = _state(wh)
    assert [f[0] for f in facts] == [3, 4]
    assert 2 not in [loc[0] for loc in locations]
    ingest_file(wh, _file(HEADER + "Eta,POINT (2.0 2.0),POINT (1.0 1.0),2018-05-06 00:00:00,src_b\n"),
                batch_id=107, received_at=T0 + dt.timedelta(days=5))
    locations, _, facts = _state(wh)
    # The removed point comes back under a new id; fact ids continue after the last issued one.
    assert (6, "Eta", "2.0", "2.0") in locations
    assert facts[-1] == (6, 6, 1, 2)
    assert [r.id for r in wh.appended_facts().collect()] == [6]


def test_line_numbers_with_gaps_still_give_dense_ids(spark):
    # Invented lines whose numbers skip values: ids follow the rank of the line number.
    lines = spark.createDataFrame(
        [(9, 7, "A", "POINT (1 1)", "POINT (2 2)", "2018-05-01 08:00:00", "s"),
         (9, 2, "A", "POINT (3 3)", "POINT (1 1)", "2018-05-01 09:00:00", "s"),
         (8, 1, "B", "POINT (2 2)", "POINT (4 4)", "2018-05-01 10:00:00", "t"),
         (9, 40, "A", "POINT (5 5)", "POINT (5 5)", "2018-05-01 11:00:00", "s")],
        "batch_id long, line_no long, region string, origin_coord string, destination_coord string, "
        "datetime string, datasource string",
    )
    deliveries = spark.createDataFrame(
        [(9, 1, T0), (8, 1, T0 + dt.timedelta(minutes=1))], "batch_id long, attempt int, received_at timestamp"
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripstar-wh-")).create()
    wh.load(lines, deliveries)
    facts = sorted(tuple(r) for r in wh.star().fact.select("id", "location_orig_id", "location_dest_id").collect())
    # Batch 9 arrives first: lines 2, 7, 40 get ids 1-3; batch 8 follows with id 4.
    # Points: origins of batch 9 by line (3 3), (1 1), (5 5), then its destination (2 2); then (4 4).
    assert facts == [(1, 1, 2), (2, 2, 4), (3, 3, 3), (4, 4, 5)]


def test_copies_of_a_line_load_once_and_only_their_batches_are_singled_out(spark):
    # Invented lines: batch 9 was delivered twice over, batch 8 was not.
    line = ("A", "POINT (1 1)", "POINT (2 2)", "2018-05-01 08:00:00", "s")
    lines = spark.createDataFrame(
        [(9, 1, *line), (9, 2, *line), (9, 1, *line), (9, 2, *line), (8, 1, *line), (8, 2, *line)],
        "batch_id long, line_no long, region string, origin_coord string, destination_coord string, "
        "datetime string, datasource string",
    )
    assert [r.batch_id for r in batches_with_copies(lines).collect()] == [9]
    deliveries = spark.createDataFrame(
        [(9, 1, T0), (8, 1, T0 + dt.timedelta(minutes=1))], "batch_id long, attempt int, received_at timestamp"
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripstar-wh-")).create()
    wh.load(lines, deliveries)
    facts = wh.star(origins=True).fact.select("id", "batch_id", "line_no").collect()
    assert sorted(map(tuple, facts)) == [(1, 9, 1), (2, 9, 2), (3, 8, 1), (4, 8, 2)]


def test_an_offset_stands_for_one_batch(spark):
    # Batch 7 has no lines and would otherwise share its offset with the batch after it.
    rows = [(5, 3, "loaded"), (7, 0, "loaded"), (2, 4, "loaded"), (9, 6, "rejected"), (1, 2, "loaded")]
    days = [(b, T0 + dt.timedelta(days=day), n, status) for day, (b, n, status) in enumerate(rows)]
    classified = spark.createDataFrame(days, "batch_id bigint, arrived_at timestamp, rows_read bigint, status string")
    assert sorted(map(tuple, batch_offsets(classified).collect())) == [(1, 7), (2, 3), (5, 0)]
