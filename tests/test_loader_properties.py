"""Random small deliveries (invented rows) loaded at once must equal the one-by-one model."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripstar.sources.star import Star
from tripstar.sources.warehouse import Warehouse
from tests.test_sequential_model import model

POINTS = ["POINT (1 1)", "POINT (1.0 1)", "POINT (2 2)", "POINT (-3.5 4)", "POINT(9 9)", None,
          "SRID=4326;POINT (5 5)", "POINT (1.2.3 --)"]
REGIONS = ["Alpha", "alpha", " Beta", None, "Zélande"]
SOURCES = ["cheap_mobile", "cheap_mobile ", "src_b", None, "x" * 256]
TIMES = ["2020-01-02 03:04:05", "2020-2-30 00:00:00", "not-a-date", None, "2021-3-4 6:05:09"]

line = st.tuples(st.sampled_from(REGIONS), st.sampled_from(POINTS), st.sampled_from(POINTS),
                 st.sampled_from(TIMES), st.sampled_from(SOURCES))
delivery = st.tuples(st.integers(1, 4), st.lists(line, min_size=0, max_size=6))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries=st.lists(delivery, min_size=1, max_size=5), validate=st.booleans())
def test_random_deliveries_match_model(spark, deliveries, validate):
    stored_loc = spark.createDataFrame([(1, "Stored", "1", "1"), (3, None, "2", "2")],
                                       "id long, region string, latitude string, longitude string")
    stored_src = spark.createDataFrame([(2, "src_b")], "id long, source_name string")
    stored_fact = spark.createDataFrame([(7, 1, 3, 2, None)], "id long, location_orig_id long, "
                                        "location_dest_id long, datasource_id long, datetime timestamp_ntz")
    base = Star(location=stored_loc, source=stored_src, fact=stored_fact)
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    delivery_rows, line_rows, batches = [], [], {}
    for n, (batch_id, lines) in enumerate(deliveries):
        attempt = 1 + sum(1 for b, _ in deliveries[:n] if b == batch_id)
        delivery_rows.append((batch_id, attempt, t0 + dt.timedelta(minutes=n)))
        if attempt == 1:
            for i, (region, o, d, t, s) in enumerate(lines, start=1):
                line_rows.append((batch_id, i, region, o, d, t, s))
                batches.setdefault(batch_id, []).append(
                    {"line_no": i, "region": region, "origin_coord": o, "destination_coord": d,
                     "datetime": t, "datasource": s})
    lines_df = spark.createDataFrame(line_rows, "batch_id long, line_no long, region string, origin_coord string, "
                                     "destination_coord string, datetime string, datasource string")
    deliveries_df = spark.createDataFrame(delivery_rows, "batch_id long, attempt int, received_at timestamp")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripstar-prop-"), base).create()
    wh.load(lines_df, deliveries_df, validate=validate)

    class D:
        def __init__(self, b, a, r):
            self.batch_id, self.attempt, self.received_at = b, a, r

    exp_locations, exp_sources, exp_facts = model(
        ([(1, "Stored", "1", "1"), (3, None, "2", "2")], [(2, "src_b")], [(7,)]),
        batches, [D(*r) for r in delivery_rows], validate,
    )
    star = wh.star()
    assert sorted(tuple(r) for r in wh.appended_facts().select(
        "id", "location_orig_id", "location_dest_id", "datasource_id", "datetime").collect()) == sorted(exp_facts)
    assert sorted(tuple(r) for r in star.location.where("id > 3").collect()) == sorted(exp_locations)
    assert sorted(tuple(r) for r in star.source.where("id > 2").collect()) == sorted(exp_sources)
