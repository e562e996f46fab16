"""Trip endpoints: a trip paired with each location that is its origin or destination.

Written as an OR join (``orig = id OR dest = id``) this plans as a nested-loop join; here
each fact is unrolled into its distinct endpoint ids, which then meet the location table in
an equi-join. A round trip unrolls to one endpoint, so it matches its location once.

Most analyses only need per-location aggregates of the endpoints, so they aggregate the
facts by location id first (map-side partial aggregation absorbs hot locations such as a
depot) and join the much smaller per-location result to the location table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def endpoint_ids(fact: DataFrame, *keep: str) -> DataFrame:
    """One row per (fact row, distinct endpoint id) with ``location_id`` and ``role``.

    role is 'origin', 'destination', or 'both' for a round trip. NULL ids are dropped.
    """
    o, d = F.col("location_orig_id"), F.col("location_dest_id")
    ends = F.when(
        o.eqNullSafe(d),
        F.array(F.struct(o.alias("location_id"), F.lit("both").alias("role"))),
    ).otherwise(
        F.array(
            F.struct(o.alias("location_id"), F.lit("origin").alias("role")),
            F.struct(d.alias("location_id"), F.lit("destination").alias("role")),
        )
    )
    return (
        fact.select(*keep, F.explode(ends).alias("_e"))
        .select(*keep, "_e.location_id", "_e.role")
        .where(F.col("location_id").isNotNull())
    )


def latest_key(datetime: Column, datasource_id: Column) -> Column:
    """Ordering key whose max is the latest timed trip, ties to the lowest source id (NULL last).

    NULL datetimes give a NULL key, which max() skips; structs order NULL fields lowest,
    so negating the source id makes the lowest id win and a NULL id lose.
    """
    return F.when(datetime.isNotNull(), F.struct(datetime.alias("datetime"), (-datasource_id).alias("neg_source")))


def location_endpoint_stats(fact: DataFrame) -> DataFrame:
    """Per endpoint location id: n_matches and the latest timed trip touching it."""
    ends = endpoint_ids(fact, "datasource_id", "datetime")
    return ends.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.max(latest_key(F.col("datetime"), F.col("datasource_id"))).alias("latest"),
    )


def endpoint_matches(fact: DataFrame, location: DataFrame, *fact_cols: str) -> DataFrame:
    """Row-level OR join: each fact row with each location row that is one of its endpoints."""
    ends = endpoint_ids(fact, *fact_cols)
    loc = location.select(F.col("id").alias("location_id"), "region")
    return ends.join(loc, "location_id", "inner")
