"""Estimating queries against exact counts: relative error bounds and the hot-point threshold."""

import pytest

from tripstar.jobs import deliveries
from tripstar.jobs.batch_steps import PARSED_SQL
from tests.helpers import data_dir, duck_rows

ENDS_SQL = f"""
SELECT region, origin_longitude AS lon, origin_latitude AS lat FROM ({PARSED_SQL})
WHERE origin_longitude IS NOT NULL AND origin_latitude IS NOT NULL
UNION ALL
SELECT region, destin_longitude, destin_latitude FROM ({PARSED_SQL})
WHERE destin_longitude IS NOT NULL AND destin_latitude IS NOT NULL
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_points_per_region_within_five_percent(spark, sf):
    folder = data_dir(sf)
    exact = dict(duck_rows(folder, f"SELECT region, count(DISTINCT (lon, lat)) FROM ({ENDS_SQL}) GROUP BY 1")[0])
    est = {r.region: r.est_points for r in deliveries.approx_distinct_points_per_region(spark, folder).collect()}
    assert set(est) == set(exact)
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.05 * n, region


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_busiest_points(spark, sf):
    folder = data_dir(sf)
    counts = {(a, b): n for a, b, n in duck_rows(folder, f"SELECT lon, lat, count(*) FROM ({ENDS_SQL}) GROUP BY 1, 2")[0]}
    total = sum(counts.values())
    got = {(r.longitude, r.latitude): r.est_endpoints for r in deliveries.approx_busiest_points(spark, folder).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.1 * counts[p] for p in got)
