"""Analyses of the stored star.

Region questions count endpoint matches: a trip paired with each location that is its
origin or destination (a round trip once). They are answered from one per-location
aggregate of the facts (count and latest timed trip), joined to the location table, so the
fact table is scanned once and never joined row by row for counting.

Orderings are explicit and deterministic: regions ascend by code point with NULL last,
source ids ascend with NULL last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import quarter_name
from tripstar.operators.endpoints import endpoint_ids, endpoint_matches, location_endpoint_stats
from tripstar.sources.star import Star

DEPOT_LONGITUDE = "11.20418830157734"
DEPOT_LATITUDE = "51.33702561843927"


def _regions(location: DataFrame) -> DataFrame:
    return location.select(F.col("id").alias("location_id"), "region")


def location_stats(star: Star) -> DataFrame:
    """Per location row: region, n_matches and latest (datetime, -datasource_id) key."""
    return location_endpoint_stats(star.fact).join(_regions(star.location), "location_id", "inner")


def region_counts(star: Star) -> DataFrame:
    """(region, trip_count): endpoint matches per location region, NULL region a group."""
    return location_stats(star).groupBy("region").agg(F.sum("n_matches").cast("bigint").alias("trip_count"))


def _top(counts: DataFrame, k: int) -> DataFrame:
    order = [F.desc("trip_count"), F.asc_nulls_last("region")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_regions(star: Star, k: int = 2) -> DataFrame:
    """(rank, region, trip_count) of the k regions with most endpoint matches."""
    return _top(region_counts(star), k).select("rank", "region", "trip_count")


def _region_stats(star: Star) -> DataFrame:
    """(region, trip_count, latest): both from one pass over the facts."""
    return location_stats(star).groupBy("region").agg(
        F.sum("n_matches").cast("bigint").alias("trip_count"), F.max("latest").alias("latest")
    )


def _top_region_stats(star: Star, k: int = 2) -> DataFrame:
    return _top(_region_stats(star), k).where(F.col("region").isNotNull())


def _latest_overall(stats: DataFrame) -> DataFrame:
    """The single latest timed match: ties by region, then lowest source id (NULL last)."""
    return (
        stats.where(F.col("latest").isNotNull())
        .orderBy(F.desc("latest.datetime"), F.asc("region"), F.desc_nulls_last("latest.neg_source"))
        .limit(1)
        .select(
            "region",
            (-F.col("latest.neg_source")).alias("datasource_id"),
            F.col("latest.datetime").alias("datetime"),
        )
    )


def _with_source_name(df: DataFrame, source: DataFrame) -> DataFrame:
    names = source.select(F.col("id").alias("datasource_id"), F.col("source_name").alias("latest_datasource"))
    return df.join(names, "datasource_id", "inner").select(
        "latest_datasource", "datasource_id", "region", F.to_date("datetime").alias("latest_datetime")
    )


def latest_datasource_top_regions(star: Star) -> DataFrame:
    """Source of the single latest trip touching either of the two busiest regions (0 or 1 row)."""
    return _with_source_name(_latest_overall(_top_region_stats(star)), star.source)


def latest_datasource_per_region(star: Star) -> DataFrame:
    """For each of the two busiest regions, the source of its latest timed trip."""
    best = _top_region_stats(star).where(F.col("latest").isNotNull()).select(
        "region", (-F.col("latest.neg_source")).alias("datasource_id"), F.col("latest.datetime").alias("datetime")
    )
    return _with_source_name(best, star.source)


def region_summary(star: Star) -> DataFrame:
    """Per region: endpoint matches and the latest timed trip touching it, with its source.

    The same summary a folder stream keeps current per micro-batch; ties on the latest
    time go to the lowest source id (NULL last).
    """
    per = _region_stats(star)
    names = star.source.select(F.col("id").alias("latest_datasource_id"), F.col("source_name").alias("latest_datasource"))
    return per.select(
        "region", "trip_count", F.col("latest.datetime").alias("latest_datetime"),
        (-F.col("latest.neg_source")).alias("latest_datasource_id"),
    ).join(names, "latest_datasource_id", "left").select(
        "region", "trip_count", "latest_datetime", "latest_datasource_id", "latest_datasource"
    )


def limit_one(star: Star) -> DataFrame:
    """One match at the latest time in the two busiest regions: (region, datasource_id, trip_date)."""
    return _latest_overall(_top_region_stats(star)).select(
        "region", "datasource_id", F.to_date("datetime").alias("trip_date")
    )


def max_datetime(star: Star) -> DataFrame:
    """(top_max, overall_max): latest time in the two busiest regions and over all trips."""
    overall = star.fact.agg(F.max("datetime")).scalar()
    return _top_region_stats(star).agg(F.max("latest.datetime").alias("top_max")).withColumn("overall_max", overall)


def source_id_of(star: Star, name: str) -> Column:
    """The id of the one source stored under ``name``, as a scalar subquery.

    No such source gives NULL (so nothing matches); two or more make the query fail.
    """
    return star.source.where(F.col("source_name") == F.lit(name)).select("id").scalar()


def regions_for_datasource(star: Star, name: str = "cheap_mobile") -> DataFrame:
    """Sorted distinct regions where trips of the named source start or end."""
    facts = star.fact.where(F.col("datasource_id") == source_id_of(star, name))
    ids = endpoint_ids(facts).select("location_id").distinct()
    regions = ids.join(_regions(star.location), "location_id", "inner").select("region").distinct()
    return regions.orderBy(F.asc_nulls_last("region"))


def distinct_regions(star: Star, datasource_id: int | None = None) -> DataFrame:
    """Each region some trip (of ``datasource_id`` if given) starts or ends in, once."""
    facts = star.fact if datasource_id is None else star.fact.where(F.col("datasource_id") == datasource_id)
    ids = endpoint_ids(facts).select("location_id").distinct()
    return ids.join(_regions(star.location), "location_id", "inner").select("region").distinct()


def source_region_lists(star: Star) -> DataFrame:
    """Per stored source row: the sorted distinct regions its trips touch (NULL last)."""
    pairs = endpoint_ids(star.fact, "datasource_id").select("datasource_id", "location_id").distinct()
    regions = pairs.join(_regions(star.location), "location_id", "inner").select("datasource_id", "region").distinct()
    lists = regions.groupBy("datasource_id").agg(
        F.array_sort(F.transform(F.collect_list(F.struct("region")), lambda s: s["region"])).alias("regions")
    )
    src = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    return src.join(lists, "datasource_id", "left").select(
        "datasource_id", "source_name", F.coalesce("regions", F.array().cast("array<string>")).alias("regions")
    )


def region_source_counts(star: Star) -> DataFrame:
    """Endpoint matches per (region, datasource_id), with the source name."""
    per = endpoint_ids(star.fact, "datasource_id").groupBy("location_id", "datasource_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        per.join(_regions(star.location), "location_id", "inner")
        .groupBy("region", "datasource_id")
        .agg(F.sum("n").cast("bigint").alias("trip_count"))
    )
    names = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    return counts.join(names, "datasource_id", "left").select("region", "datasource_id", "source_name", "trip_count")


def latest_trip_per_datasource(star: Star) -> DataFrame:
    """Per stored source row: number of trips and time of the latest one."""
    per = star.fact.groupBy("datasource_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.max("datetime").alias("latest_datetime")
    )
    src = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    return src.join(per, "datasource_id", "left").select(
        "datasource_id", "source_name", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"), "latest_datetime"
    )


def round_trips(star: Star) -> DataFrame:
    """Trips whose origin id equals their destination id, once per fact id."""
    rt = (
        star.fact.where(F.col("location_orig_id") == F.col("location_dest_id"))
        .select(F.col("id").alias("fact_id"), F.col("location_orig_id").alias("location_id"), "datetime")
        .dropDuplicates(["fact_id"])
    )
    return rt.join(_regions(star.location), "location_id", "left").select("fact_id", "location_id", "region", "datetime")


def cross_region_trips(star: Star) -> DataFrame:
    """Trips per (origin region, destination region) where the two differ (NULL-safe)."""
    pairs = star.fact.groupBy("location_orig_id", "location_dest_id").agg(F.count(F.lit(1)).alias("n"))
    o = star.location.select(F.col("id").alias("location_orig_id"), F.col("region").alias("origin_region"))
    d = star.location.select(F.col("id").alias("location_dest_id"), F.col("region").alias("dest_region"))
    both = pairs.join(o, "location_orig_id", "inner").join(d, "location_dest_id", "inner")
    return (
        both.where(~F.col("origin_region").eqNullSafe(F.col("dest_region")))
        .groupBy("origin_region", "dest_region")
        .agg(F.sum("n").cast("bigint").alias("n_trips"))
    )


def busiest_locations(star: Star, k: int = 10) -> DataFrame:
    """The k locations with most endpoint matches, ties by id."""
    stats = location_endpoint_stats(star.fact)
    loc = star.location.select(F.col("id").alias("location_id"), "region", "longitude", "latitude")
    order = [F.desc("n_matches"), F.asc("location_id")]
    top = stats.join(loc, "location_id", "inner").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "location_id", "region", "longitude", "latitude", F.col("n_matches").cast("bigint").alias("n_matches"),
    )


def trip_details(star: Star) -> DataFrame:
    """Each fact widened with both endpoints' region and coordinates and its source name."""
    o = star.location.select(
        F.col("id").alias("location_orig_id"),
        F.col("region").alias("origin_region"),
        F.col("longitude").alias("origin_longitude"),
        F.col("latitude").alias("origin_latitude"),
    )
    d = star.location.select(
        F.col("id").alias("location_dest_id"),
        F.col("region").alias("dest_region"),
        F.col("longitude").alias("dest_longitude"),
        F.col("latitude").alias("dest_latitude"),
    )
    s = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    wide = (
        star.fact.join(o, "location_orig_id", "left")
        .join(d, "location_dest_id", "left")
        .join(s, "datasource_id", "left")
    )
    return wide.select(
        F.col("id").alias("fact_id"), "datetime", "origin_region", "origin_longitude", "origin_latitude",
        "dest_region", "dest_longitude", "dest_latitude", "datasource_id", "source_name",
    )


def endpoint_or_join(star: Star) -> DataFrame:
    """Row-level endpoint matches with the role of the location in the trip."""
    fact = star.fact.withColumnRenamed("id", "fact_id")
    m = endpoint_matches(fact, star.location, "fact_id", "datasource_id", "datetime")
    return m.select("fact_id", "location_id", "region", "datasource_id", "datetime", "role")


def semi_join_regions(star: Star) -> DataFrame:
    """Endpoint matches whose location lies in one of the two busiest regions."""
    top = top_regions(star, 2).where(F.col("region").isNotNull()).select("region")
    locations = star.location.join(top, "region", "left_semi")
    fact = star.fact.withColumnRenamed("id", "fact_id")
    m = endpoint_matches(fact, locations, "fact_id", "datasource_id", "datetime")
    return m.select("fact_id", "datasource_id", "datetime", "region")


def sort_trips_desc(star: Star) -> DataFrame:
    """Matches of the two busiest regions, newest first, with their 1-based position.

    Rows are numbered within the hour of their time, or within region, source and a range of
    fact ids where they have none. A row's bucket depends on the row alone, so positions do not
    change if a part of the plan runs again.
    """
    untimed = F.col("datetime").isNull()
    rows = semi_join_regions(star).withColumns({
        "_hour": F.date_trunc("hour", "datetime"),
        "_region": F.when(untimed, F.col("region")),
        "_source": F.when(untimed, F.col("datasource_id")),
        "_range": F.when(untimed, F.floor(F.col("fact_id") / (1 << 20))),
    })
    bucket = ["_hour", "_region", "_source", "_range"]
    order = [F.desc_nulls_first("_hour"), F.asc("_region"), F.asc_nulls_last("_source"), F.asc("_range")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    first = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_n")).select(
        *(F.col(c).alias(f"{c}_of") for c in bucket), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(*bucket).orderBy(
        F.desc_nulls_first("datetime"), F.asc("region"), F.asc_nulls_last("datasource_id"), F.asc("fact_id")
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in bucket]
    numbered = rows.withColumn("_nth", F.row_number().over(within)).join(first, same)
    position = (F.col("_before") + F.col("_nth")).cast("bigint").alias("position")
    return numbered.select(position, "fact_id", "datasource_id", "region", "datetime").orderBy("position")


def sort_regions_asc(star: Star) -> DataFrame:
    """Distinct stored regions in code-point order, NULL last, with their position."""
    regions = star.location.select("region").distinct()
    order = [F.asc_nulls_last("region")]
    return regions.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "region").orderBy(
        "position"
    )


def cte_chain(star: Star) -> DataFrame:
    """One row explaining the latest-source answer: top two regions, latest time, chosen source."""
    top = _top(_region_stats(star), 2)
    row = top.agg(
        F.max(F.when(F.col("rank") == 1, F.col("region"))).alias("first_region"),
        F.max(F.when(F.col("rank") == 1, F.col("trip_count"))).alias("first_count"),
        F.max(F.when(F.col("rank") == 2, F.col("region"))).alias("second_region"),
        F.max(F.when(F.col("rank") == 2, F.col("trip_count"))).alias("second_count"),
        F.max(F.when(F.col("region").isNotNull(), F.col("latest.datetime"))).alias("max_datetime"),
    )
    chosen = latest_datasource_top_regions(star).select(F.struct("latest_datasource", "datasource_id", "latest_datetime"))
    return row.withColumn("_chosen", chosen.scalar()).select(
        *row.columns, "_chosen.latest_datasource", "_chosen.datasource_id", "_chosen.latest_datetime"
    )


def inner_join_datasource(star: Star) -> DataFrame:
    """Facts with their source name; facts without a known source drop out."""
    s = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    return star.fact.join(s, "datasource_id", "inner").select(
        F.col("id").alias("fact_id"), "datasource_id", "source_name", "datetime"
    )


def filter_scalar_subquery(star: Star, name: str = "cheap_mobile") -> DataFrame:
    """Facts of the one source named ``name`` (none: empty; several: the query fails)."""
    return star.fact.where(F.col("datasource_id") == source_id_of(star, name))


def filter_equals(star: Star, longitude: str | None = DEPOT_LONGITUDE, latitude: str | None = DEPOT_LATITUDE) -> DataFrame:
    """Stored locations with exactly this coordinate text."""
    return star.location.where((F.col("longitude") == F.lit(longitude)) & (F.col("latitude") == F.lit(latitude)))


def count_matching(
    star: Star, name: str | None = "cheap_mobile", longitude: str | None = DEPOT_LONGITUDE,
    latitude: str | None = DEPOT_LATITUDE,
) -> DataFrame:
    """(n_sources, n_locations) stored under a source name and a coordinate text."""
    n_loc = filter_equals(star, longitude, latitude).agg(F.count(F.lit(1))).scalar()
    return star.source.agg(
        F.count(F.when(F.col("source_name") == F.lit(name), F.lit(1))).cast("bigint").alias("n_sources")
    ).select("n_sources", n_loc.cast("bigint").alias("n_locations"))


def trips_per_region_quarter(star: Star) -> DataFrame:
    """Timed trips per origin region, calendar year and quarter label."""
    d = F.to_date("datetime")
    per = (
        star.fact.where(F.col("datetime").isNotNull())
        .groupBy(F.col("location_orig_id").alias("location_id"), F.year(d).alias("year"), quarter_name(d).alias("quarter_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per.join(_regions(star.location), "location_id", "inner")
        .groupBy("region", "year", "quarter_name")
        .agg(F.sum("n").cast("bigint").alias("n_trips"))
    )


def busiest_routes(star: Star, k: int = 10) -> DataFrame:
    """The k (origin, destination) location pairs with most trips, ties by the two ids.

    Facts are counted per id pair first; only the k winning pairs meet the location table.
    """
    pairs = star.fact.groupBy("location_orig_id", "location_dest_id").agg(F.count(F.lit(1)).alias("n_trips"))
    order = [F.desc("n_trips"), F.asc("location_orig_id"), F.asc("location_dest_id")]
    top = pairs.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    o = star.location.select(F.col("id").alias("location_orig_id"), F.col("region").alias("origin_region"))
    d = star.location.select(F.col("id").alias("location_dest_id"), F.col("region").alias("dest_region"))
    return (
        top.join(o, "location_orig_id", "left")
        .join(d, "location_dest_id", "left")
        .select("rank", "location_orig_id", "origin_region", "location_dest_id", "dest_region",
                F.col("n_trips").cast("bigint").alias("n_trips"))
    )


def trips_per_source_month(star: Star) -> DataFrame:
    """Timed trips per stored source id and calendar month, with the source name and the month's span."""
    d = F.to_date("datetime")
    per = (
        star.fact.where(F.col("datetime").isNotNull())
        .groupBy("datasource_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_trips"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )
    names = star.source.select(F.col("id").alias("datasource_id"), "source_name")
    return per.join(names, "datasource_id", "left").select(
        "datasource_id", "source_name", "year", "month", "n_trips", "first_datetime", "last_datetime"
    )
