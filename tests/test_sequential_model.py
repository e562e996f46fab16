"""The set-based loader against a brute-force model that loads deliveries one by one.

The model walks the deliveries in arrival order in plain Python, exactly as a row-at-a-time
loader would: skip retried batch ids, reject batches with a broken line, add unseen sources
and points (origins of a batch before its destinations), then one fact per line. The Spark
loader must give the same tables whether all deliveries are applied in one load or each in
its own load.
"""

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tripstar.jobs.common import deliveries, given_star, lines
from tripstar.sources.warehouse import Warehouse
from tests.helpers import data_dir

POINT = re.compile(r"POINT \(([-0-9.]+) ([-0-9.]+)\)")
SHAPE = re.compile(r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", re.ASCII)


def _point(text):
    m = POINT.search(text) if text is not None else None
    return (m.group(1), m.group(2)) if m else (None, None)


def _time(text):
    m = SHAPE.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    if s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _invalid(line):
    for coord in (line["origin_coord"], line["destination_coord"]):
        lon, lat = _point(coord)
        if lon is None or lat is None or len(lon) > 25 or len(lat) > 25:
            return True
    ds, region = line["datasource"], line["region"]
    return ds is None or len(ds) > 255 or (region is not None and len(region) > 100)


def model(star_rows, batches, delivery_rows, validate=True):
    locations, sources, facts = star_rows
    point_id, source_id = {}, {}
    for i, region, lat, lon in sorted(locations, key=lambda r: r[0]):
        if lon is not None and lat is not None:
            point_id.setdefault((lon, lat), i)
    for i, name in sorted(sources):
        if name is not None:
            source_id.setdefault(name, i)
    last_loc = max((r[0] for r in locations), default=0)
    last_src = max((r[0] for r in sources), default=0)
    last_fact = max((r[0] for r in facts), default=0)
    new_locations, new_sources, new_facts, seen = [], [], [], set()
    for d in sorted(delivery_rows, key=lambda r: (r.received_at, r.batch_id, r.attempt)):
        if d.batch_id in seen:
            continue
        seen.add(d.batch_id)
        batch = sorted(batches.get(d.batch_id, []), key=lambda r: r["line_no"])
        if validate and any(_invalid(line) for line in batch):
            continue
        for line in batch:
            if line["datasource"] is not None and line["datasource"] not in source_id:
                last_src += 1
                source_id[line["datasource"]] = last_src
                new_sources.append((last_src, line["datasource"]))
        for coord in ("origin_coord", "destination_coord"):
            for line in batch:
                pair = _point(line[coord])
                if None not in pair and pair not in point_id:
                    last_loc += 1
                    point_id[pair] = last_loc
                    new_locations.append((last_loc, line["region"], pair[1], pair[0]))
        for line in batch:
            last_fact += 1
            new_facts.append((
                last_fact,
                point_id.get(_point(line["origin_coord"])),
                point_id.get(_point(line["destination_coord"])),
                source_id.get(line["datasource"]),
                _time(line["datetime"]),
            ))
    return new_locations, new_sources, new_facts


def expected(spark, folder, validate):
    star = given_star(spark, folder)
    star_rows = (
        [tuple(r) for r in star.location.collect()],
        [tuple(r) for r in star.source.collect()],
        [tuple(r) for r in star.fact.select("id").collect()],
    )
    batches = {}
    for r in lines(spark, folder).collect():
        batches.setdefault(r.batch_id, []).append(r.asDict())
    return model(star_rows, batches, deliveries(spark, folder).collect(), validate)


@pytest.mark.parametrize(
    "sf, one_by_one, validate",
    [("sf0.001", False, True), ("sf0.001", True, True), ("sf0.001", False, False), ("sf0.001", True, False),
     ("odd", False, False)],
)
def test_loader_matches_model(spark, sf, one_by_one, validate):
    folder = data_dir(sf)
    exp_locations, exp_sources, exp_facts = expected(spark, folder, validate)
    base = given_star(spark, folder)
    root = tempfile.mkdtemp(prefix="tripstar-model-")
    wh = Warehouse(spark, root, base).create()
    all_lines, all_deliveries = lines(spark, folder), deliveries(spark, folder)
    if one_by_one:
        for d in all_deliveries.orderBy("received_at", "batch_id", "attempt").collect():
            one = all_deliveries.where((F.col("batch_id") == d.batch_id) & (F.col("attempt") == d.attempt))
            wh.load(all_lines.where(F.col("batch_id") == d.batch_id), one, validate=validate)
    else:
        wh.load(all_lines, all_deliveries, validate=validate)
    facts = sorted(tuple(r) for r in wh.appended_facts().select(
        "id", "location_orig_id", "location_dest_id", "datasource_id", "datetime").collect())
    assert facts == sorted(exp_facts)
    star = wh.star()
    max_stored_loc = base.location.agg(F.max("id")).first()[0]
    max_stored_src = base.source.agg(F.max("id")).first()[0]
    assert sorted(tuple(r) for r in star.location.where(F.col("id") > max_stored_loc).collect()) == sorted(exp_locations)
    assert sorted(tuple(r) for r in star.source.where(F.col("id") > max_stored_src).collect()) == sorted(exp_sources)
