"""Stops against choosing them one by one."""

from math import asin, cos, radians, sin, sqrt

import pytest

from tripstar.jobs.common import given_star
from tripstar.plans.stops import place_stops
from tripstar.sources.star import Star
from tests.helpers import data_dir, duck_rows

TRAFFIC = """
SELECT l.id, TRY_CAST(longitude AS DOUBLE), TRY_CAST(latitude AS DOUBLE), count(*) AS n
FROM location_dim l JOIN trip_fact f ON l.id = location_orig_id OR l.id = location_dest_id
WHERE regexp_matches(longitude, '^-?[0-9]+(\\.[0-9]+)?$') AND regexp_matches(latitude, '^-?[0-9]+(\\.[0-9]+)?$')
  AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180 AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90
GROUP BY ALL
"""


def metres(a, b):
    (x, y), (v, w) = ([radians(d) for d in p] for p in (a, b))
    return 2 * 6_371_000 * asin(min(1, sqrt(sin((w - y) / 2) ** 2 + cos(y) * cos(w) * sin((v - x) / 2) ** 2)))


def one_by_one(rows, reach):
    stops = {}
    for key, lon, lat, _ in sorted(rows, key=lambda r: (-r[3], r[0])):
        if all(metres((lon, lat), at) > reach for at in stops.values()):
            stops[key] = (lon, lat)
    served = {key: [0, 0] for key in stops}
    for _, lon, lat, n in rows:
        own = min(stops, key=lambda s: (metres((lon, lat), stops[s]), s))
        served[own][0] += 1
        served[own][1] += n
    return {key: tuple(n) for key, n in served.items()}


def found(df):
    return {r.location_id: (r.n_locations, r.n_endpoints) for r in df.collect()}


@pytest.mark.parametrize("sf, reach", [("sf0.001", 500.0), ("sf0.001", 20_000.0), ("odd", 3_000.0)])
def test_stops_are_those_chosen_one_by_one(spark, sf, reach):
    rows, _ = duck_rows(data_dir(sf), TRAFFIC)
    assert found(place_stops(given_star(spark, data_dir(sf)), reach)) == one_by_one(rows, reach)


def test_date_line_and_pole(spark):
    places = [(1, "179.999", "0"), (2, "-179.999", "0"), (3, "0", "89.999"), (4, "180", "89.999"), (5, "10", "x")]
    location = spark.createDataFrame([(i, None, lat, lon) for i, lon, lat in places], "id long, region string, latitude string, longitude string")
    facts = [(n, i, i, 1, None) for n, i in enumerate((1, 2, 2, 3, 4, 5))]
    fact = spark.createDataFrame(
        facts, "id long, location_orig_id long, location_dest_id long, datasource_id long, datetime timestamp_ntz"
    )
    assert found(place_stops(Star(location=location, source=None, fact=fact), 500.0)) == {2: (2, 3), 3: (2, 2)}
    assert found(place_stops(Star(location=location, source=None, fact=fact.limit(0)), 500.0)) == {}
