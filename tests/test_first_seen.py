from tripstar.plans.deliveries import source_first_seen


def test_a_batch_without_a_delivery_does_not_hide_the_first_arrival(spark):
    # Made-up lines; batch 1 was never delivered.
    lines = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "datasource string, batch_id bigint")
    arrivals = spark.sql("select * from values (2L, timestamp_seconds(20)), (3L, timestamp_seconds(10)) as t(batch_id, received_at)")
    out = source_first_seen(lines, arrivals, spark.createDataFrame([("b",)], "source_name string"))
    rows = out.selectExpr("datasource", "unix_seconds(first_received_at)", "first_batch_id", "n_lines", "stored").collect()
    assert sorted(map(tuple, rows)) == [("a", 10, 3, 3, False), ("b", None, None, 1, True)]
