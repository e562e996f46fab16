"""Lookups in a location table that grew by loads and is too large to broadcast. All rows are invented for the test."""

from pyspark.sql import functions as F

from tripstar.functions.points import key_texts, point_key
from tripstar.operators.members import new_locations, points_of_lines, stored_point_ids


def test_points_are_found_in_a_table_of_several_parts(spark, tmp_path):
    for part, first in (("stored", 0), ("loaded", 2000)):
        ids = spark.range(first, first + 2000)
        ids.selectExpr("id", "'Alpha' region", "string(id) latitude", "'1.5' longitude").write.parquet(str(tmp_path / part))
    location = spark.read.parquet(str(tmp_path / "stored")).unionByName(spark.read.parquet(str(tmp_path / "loaded")))
    lines = spark.range(1000, 5000).select(
        F.col("id").alias("line_no"), F.lit("Beta").alias("region"), F.lit(1).alias("batch_id"),
        point_key(F.lit("1.5"), F.col("id").cast("string")).alias("origin"), point_key(F.lit("1.5"), F.lit("7")).alias("destination"),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        order = ["batch_id", "line_no"]
        new = new_locations(points_of_lines(lines, location, order), order, 4000).select("id", "latitude").collect()
        pairs = location.where("id % 2 = 0").select("longitude", "latitude")
        found = stored_point_ids(location, pairs).select("id", "latitude").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, new)) == [(n + 1, str(n)) for n in range(4000, 5000)]
    assert sorted(map(tuple, found)) == [(n, str(n)) for n in range(0, 4000, 2)]


def test_point_keys_keep_every_text_apart(spark):
    texts = [("1.5", "2"), ("1.50", "2"), ("-0.5", "-12.25"), ("1", ".52"), ("01", "2"), ("-", ".")]
    rows = spark.createDataFrame([*texts, ("1A5", "2"), ("1e5", "2"), ("1.5", None), ("", "2")], "longitude string, latitude string")
    keyed = rows.select("*", point_key("longitude", "latitude").alias("key"))
    kept = keyed.where("key is not null")
    assert sorted(map(tuple, kept.select(*key_texts("key")).collect())) == sorted(texts)
    assert kept.select("key").distinct().count() == len(texts)
