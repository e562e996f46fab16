"""Steps that show a line's text show it exactly as delivered.

The trip lines are invented for the test.
"""

from pyspark.sql import functions as F

from tripstar.jobs import batch_steps
from tripstar.session import new_scratch_dir


def test_missing_value_tokens_stay_in_the_text(spark):
    folder = new_scratch_dir(spark, "delivered")
    texts = ["", "NA", "N/A", None, "src"]
    rows = [(7, n, t, "POINT (1 2)", t, t, t) for n, t in enumerate(texts, 1)]
    columns = "region string, origin_coord string, destination_coord string, datetime string, datasource string"
    spark.createDataFrame(rows + rows[:2], f"batch_id bigint, line_no bigint, {columns}").write.parquet(f"{folder}/trip_records.parquet")

    times = batch_steps.parse_timestamps(spark, folder).orderBy("line_no").collect()
    assert [(r.datetime_text, r.datetime) for r in times] == [(t, None) for t in texts]
    derived = batch_steps.derive_columns(spark, folder).orderBy("line_no").collect()
    assert [(r.region, r.destination_coord, r.datasource) for r in derived] == [(t, t, t) for t in texts]
    sources = batch_steps.distinct_datasources(spark, folder, 7).orderBy("seen_order").collect()
    assert [r.datasource for r in sources] == texts
    ends = batch_steps.union_endpoints(spark, folder, 7).where(F.col("role") == 0).orderBy("line_no").collect()
    assert [r.region for r in ends] == texts
    points = batch_steps.distinct_points(spark, folder, 7).where("role = 'origin'").collect()
    assert {r.region for r in points} == set(texts)
