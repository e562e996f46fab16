"""Repair of a stored star: members stored twice, repeated facts, facts without valid keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.schemas import FACT_COLUMNS
from tripstar.session import stored
from tripstar.sources.star import Star
from tripstar.sources.warehouse import Warehouse


def merged_members(members: DataFrame, natural_key: list[str]) -> DataFrame:
    """(id, kept_id) of members whose natural key is also stored under a smaller id.

    Hashes tell first which members can have a twin; only those are then compared by their keys.
    """
    keyed = members.dropna(subset=natural_key).select("id", *natural_key, F.xxhash64(*natural_key).alias("hash"))
    shared = stored(keyed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "shared-hashes")
    likely = keyed.join(shared, "hash")
    twice = likely.groupBy(*natural_key).agg(F.min("id").alias("kept_id"))
    return likely.join(twice, natural_key).where("id <> kept_id").select("id", "kept_id")


def _changes(members: DataFrame, merged: DataFrame, named: DataFrame) -> DataFrame:
    """Keys of facts that cannot stay: merged ones with the id to use instead, missing ones with NULL.

    Written out first: it is small beside the facts, which then need no shuffle.
    """
    missing = named.distinct().join(members, "id", "left_anti").select("id", F.lit(None).cast("bigint").alias("kept_id"))
    return stored(merged.unionAll(missing.where("id is not null")), "key-changes")


def repaired_facts(star: Star, locations: DataFrame, sources: DataFrame) -> DataFrame:
    """Each fact once, with merged keys replaced, and ``quarantined`` where a key names no member."""
    fact = star.fact.dropDuplicates(["id"])
    ends = star.fact.select(F.explode(F.array("location_orig_id", "location_dest_id")).alias("id"))
    places = _changes(star.location, locations, ends)
    names = _changes(star.source, sources, star.fact.select(F.col("datasource_id").alias("id")))
    bad = F.lit(False)
    for key, changes in (("location_orig_id", places), ("location_dest_id", places), ("datasource_id", names)):
        change = changes.select(F.col("id").alias(f"old_{key}"), F.col("kept_id").alias(f"new_{key}"))
        fact = fact.join(change, F.col(key) == F.col(f"old_{key}"), "left")
        bad = bad | F.col(key).isNull() | (F.col(f"old_{key}").isNotNull() & F.col(f"new_{key}").isNull())
    fact = fact.withColumn("quarantined", bad)
    keys = {k: F.coalesce(f"new_{k}", k) for k in ("location_orig_id", "location_dest_id", "datasource_id")}
    return fact.withColumns(keys).select(*star.fact.columns, "quarantined")


def repair_star(wh: Warehouse) -> DataFrame:
    """Rewrite the star repaired; return its facts and the quarantined ones, as stored.

    Of members with equal natural keys the one with the least id stays. Facts without valid keys
    go to the side table ``quarantined_facts``.
    """
    star = wh.star(origins=True)
    locations = stored(merged_members(star.location, ["longitude", "latitude"]), "merged-locations")
    sources = stored(merged_members(star.source, ["source_name"]), "merged-sources")
    facts = stored(repaired_facts(star, locations, sources), "repaired-facts")
    side = wh.side_path("quarantined_facts", wh.last_commit().load_id + 1)
    facts.where("quarantined").drop("quarantined").write.mode("overwrite").parquet(side)
    wh.rewrite(Star(
        location=star.location.join(locations, "id", "left_anti"),
        source=star.source.join(sources, "id", "left_anti"),
        fact=facts.where("not quarantined").drop("quarantined"),
    ), "repair")
    aside = wh.spark.read.schema(star.fact.schema).parquet(side).select(*FACT_COLUMNS)
    return wh.star().fact.withColumn("quarantined", F.lit(False)).unionAll(aside.withColumn("quarantined", F.lit(True)))
