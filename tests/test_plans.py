"""Physical plans: no nested-loop or Cartesian joins, pruned scans, pushed filters; dense ids."""

import contextlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripstar.jobs import analytics
from tripstar.operators.keys import assign_dense_ids, running_offsets
from tests.helpers import data_dir, normalize


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_endpoint_queries_use_equi_joins(spark):
    folder = data_dir("sf0.001")
    for job in (
        analytics.latest_datasource_top_regions,
        analytics.regions_for_datasource,
        analytics.latest_datasource_per_region,
        analytics.region_counts,
        analytics.endpoint_or_join,
        analytics.sort_trips_desc,
    ):
        plan = _plan(job(spark, folder))
        assert "NestedLoopJoin" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_fact_scan_reads_only_needed_columns(spark):
    plan = _plan(analytics.regions_for_datasource(spark, data_dir("sf0.001")))
    fact_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "location_orig_id" in line]
    assert fact_schemas and all("datetime" not in s and "struct<id:" not in s for s in fact_schemas)


def test_equality_filter_reaches_the_scan(spark):
    plan = _plan(analytics.filter_equals(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(longitude), IsNotNull(latitude), EqualTo(longitude,11.20418830157734)" in plan


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.tuples(st.integers(0, 3), st.integers(1, 10_000)), unique=True, min_size=0, max_size=60),
    base=st.integers(0, 1000),
    parts=st.integers(1, 7),
    chunk=st.sampled_from([1, 4, 1 << 20]),
)
def test_dense_ids_follow_order_whatever_the_partitioning(spark, keys, base, parts, chunk):
    df = spark.createDataFrame(keys, "grp int, line long").repartition(parts)
    rows = assign_dense_ids(df, ["grp", "line"], base, chunk=chunk).collect()
    got = sorted((r.grp, r.line, r.id) for r in rows)
    expected = [(g, ln, base + i + 1) for i, (g, ln) in enumerate(sorted(keys))]
    assert got == expected


def test_dense_ids_restart_per_partition_column(spark):
    df = spark.createDataFrame([("a", 5), ("b", 2), ("a", 1), ("b", 9), ("a", 3)], "f string, seq long")
    rows = assign_dense_ids(df, ["f", "seq"], 0, "n", partition_cols=["f"]).orderBy("f", "seq").collect()
    assert [(r.f, r.seq, r.n) for r in rows] == [("a", 1, 1), ("a", 3, 2), ("a", 5, 3), ("b", 2, 1), ("b", 9, 2)]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "bigint", "string"])
def test_running_offsets_cross_days_and_runs_of_numbers(spark, kind):
    hours = [None, -30, 0, 1, 1, 25, 26, 400, 9000]
    first = {
        "bigint": "hour * 1000", "string": "lpad(string(hour + 100), 5, '0')",
        "timestamp": "timestamp_seconds(hour * 3600)", "timestamp_ntz": "cast(timestamp_seconds(hour * 3600) as timestamp_ntz)",
    }[kind]
    df = spark.createDataFrame([(h, i, i + 1) for i, h in enumerate(hours)], "hour int, batch int, n long")
    out = running_offsets(df.selectExpr(f"{first} as at", "batch", "n").repartition(4), "n", ["at", "batch"])
    assert sorted((r.batch, r._offset) for r in out.collect()) == [(i, i * (i + 1) // 2) for i in range(len(hours))]


def test_no_task_sums_a_whole_history(spark):
    """Half a million batches over 5,000 days: only one row per day meets in one task."""
    df = spark.range(500_000).selectExpr("timestamp_seconds(id * 864) as at", "id as batch", "2L as n")
    out = running_offsets(df, "n", ["at", "batch"])
    assert out.where("_offset <> 2 * batch").isEmpty()
    plan = _plan(out)
    single = [block for block in plan.split("\n\n") if "SinglePartition" in block]
    assert single and all("_in_span" in block for block in single)


def test_answers_do_not_depend_on_partitioning(spark):
    from tripstar.jobs import loading

    folder = data_dir("sf0.001")
    jobs = [
        analytics.region_counts, analytics.latest_datasource_top_regions, analytics.latest_datasource_per_region,
        analytics.source_region_lists, analytics.sort_trips_desc, loading.ingest_all_batches,
    ]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    results = []
    try:
        for parts, split in (("1", "128m"), ("37", "64k")):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            results.append([normalize(job(spark, folder).collect()) for job in jobs])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


def test_top_region_questions_scan_the_facts_once(spark):
    for job in (analytics.latest_datasource_top_regions, analytics.latest_datasource_per_region):
        plan = _plan(job(spark, data_dir("sf0.001")))
        scans = [line for line in plan.splitlines() if "ReadSchema" in line and "location_orig_id" in line]
        assert len(scans) == 1, job.__name__
