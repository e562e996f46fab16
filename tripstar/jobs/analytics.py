"""Jobs answering questions over the stored star of a folder, with SQL stating the same answers.

The SQL constants read the tables ``trip_fact``, ``location_dim`` and ``source_dim`` and write
the endpoint match as the literal OR join; they are independent statements of each result,
used by the tests to check the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.common import given_star
from tripstar.plans import analytics as A

# Endpoint matches, written as the OR join.
MATCHES_SQL = """
SELECT f.id AS fact_id, f.datasource_id, f.datetime, l.id AS location_id, l.region,
       l.longitude, l.latitude, f.location_orig_id, f.location_dest_id
FROM trip_fact f JOIN location_dim l ON f.location_orig_id = l.id OR f.location_dest_id = l.id
"""

TOP2_SQL = f"""
SELECT region FROM (SELECT region, count(*) AS c FROM ({MATCHES_SQL}) m GROUP BY region)
ORDER BY c DESC, region ASC NULLS LAST LIMIT 2
"""

REGION_COUNTS_SQL = f"""
SELECT region, count(*) AS trip_count FROM ({MATCHES_SQL}) m GROUP BY region
"""

TOP_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region ASC NULLS LAST) AS INTEGER) AS rank,
       region, trip_count
FROM ({REGION_COUNTS_SQL}) rc ORDER BY rank LIMIT 2
"""

LATEST_CANDIDATE_SQL = f"""
SELECT region, datasource_id, datetime FROM ({MATCHES_SQL}) m
WHERE region IN ({TOP2_SQL}) AND datetime IS NOT NULL
ORDER BY datetime DESC, region ASC, datasource_id ASC NULLS LAST LIMIT 1
"""

LATEST_DATASOURCE_TOP_REGIONS_SQL = f"""
SELECT s.source_name AS latest_datasource, b.datasource_id, b.region, CAST(b.datetime AS DATE) AS latest_datetime
FROM ({LATEST_CANDIDATE_SQL}) b JOIN source_dim s ON s.id = b.datasource_id
"""

LATEST_DATASOURCE_PER_REGION_SQL = f"""
WITH m AS ({MATCHES_SQL}),
ranked AS (
  SELECT region, datasource_id, datetime,
         row_number() OVER (PARTITION BY region ORDER BY datetime DESC, datasource_id ASC NULLS LAST) AS rn
  FROM m WHERE region IN ({TOP2_SQL}) AND datetime IS NOT NULL
)
SELECT s.source_name AS latest_datasource, r.datasource_id, r.region, CAST(r.datetime AS DATE) AS latest_datetime
FROM ranked r JOIN source_dim s ON s.id = r.datasource_id WHERE r.rn = 1
"""

LIMIT_ONE_SQL = f"""
SELECT region, datasource_id, CAST(datetime AS DATE) AS trip_date FROM ({LATEST_CANDIDATE_SQL}) b
"""

REGION_SUMMARY_SQL = f"""
WITH m AS ({MATCHES_SQL}),
c AS (SELECT region, count(*) AS trip_count FROM m GROUP BY region),
b AS (SELECT region, datasource_id, datetime,
             row_number() OVER (PARTITION BY region ORDER BY datetime DESC, datasource_id ASC NULLS LAST) AS rn
      FROM m WHERE datetime IS NOT NULL)
SELECT c.region, c.trip_count, b.datetime AS latest_datetime, b.datasource_id AS latest_datasource_id,
       s.source_name AS latest_datasource
FROM c LEFT JOIN b ON b.region IS NOT DISTINCT FROM c.region AND b.rn = 1
LEFT JOIN source_dim s ON s.id = b.datasource_id
"""

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, location_orig_id, location_dest_id) AS INTEGER) AS rank,
       location_orig_id, o.region AS origin_region, location_dest_id, d.region AS dest_region, n_trips
FROM (SELECT location_orig_id, location_dest_id, count(*) AS n_trips FROM trip_fact GROUP BY 1, 2
      ORDER BY n_trips DESC, location_orig_id, location_dest_id LIMIT 10) p
LEFT JOIN location_dim o ON o.id = p.location_orig_id
LEFT JOIN location_dim d ON d.id = p.location_dest_id
"""

TRIPS_PER_SOURCE_MONTH_SQL = """
SELECT f.datasource_id, s.source_name, CAST(year(f.datetime) AS INTEGER) AS year,
       CAST(month(f.datetime) AS INTEGER) AS month, count(*) AS n_trips,
       min(f.datetime) AS first_datetime, max(f.datetime) AS last_datetime
FROM trip_fact f LEFT JOIN source_dim s ON s.id = f.datasource_id
WHERE f.datetime IS NOT NULL
GROUP BY f.datasource_id, s.source_name, 3, 4
"""

MAX_DATETIME_SQL = f"""
SELECT (SELECT max(datetime) FROM ({MATCHES_SQL}) m WHERE region IN ({TOP2_SQL})) AS top_max,
       (SELECT max(datetime) FROM trip_fact) AS overall_max
"""

REGIONS_FOR_DATASOURCE_SQL = f"""
SELECT DISTINCT region FROM ({MATCHES_SQL}) m
WHERE datasource_id = (SELECT id FROM source_dim WHERE source_name = 'cheap_mobile')
ORDER BY region ASC NULLS LAST
"""

DISTINCT_REGIONS_SQL = f"SELECT DISTINCT region FROM ({MATCHES_SQL}) m"

SOURCE_REGION_LISTS_SQL = f"""
WITH r AS (SELECT DISTINCT datasource_id, region FROM ({MATCHES_SQL}) m)
SELECT s.id AS datasource_id, s.source_name,
       coalesce((SELECT list(r.region ORDER BY r.region ASC NULLS LAST) FROM r WHERE r.datasource_id = s.id),
                []::VARCHAR[]) AS regions
FROM source_dim s
"""

REGION_SOURCE_COUNTS_SQL = f"""
SELECT m.region, m.datasource_id, s.source_name, count(*) AS trip_count
FROM ({MATCHES_SQL}) m LEFT JOIN source_dim s ON s.id = m.datasource_id
GROUP BY m.region, m.datasource_id, s.source_name
"""

LATEST_TRIP_PER_DATASOURCE_SQL = """
SELECT s.id AS datasource_id, s.source_name, count(f.id) AS n_trips, max(f.datetime) AS latest_datetime
FROM source_dim s LEFT JOIN trip_fact f ON f.datasource_id = s.id
GROUP BY s.id, s.source_name
"""

ROUND_TRIPS_SQL = """
SELECT DISTINCT f.id AS fact_id, f.location_orig_id AS location_id, l.region, f.datetime
FROM trip_fact f LEFT JOIN location_dim l ON l.id = f.location_orig_id
WHERE f.location_orig_id = f.location_dest_id
"""

CROSS_REGION_TRIPS_SQL = """
SELECT o.region AS origin_region, d.region AS dest_region, count(*) AS n_trips
FROM trip_fact f JOIN location_dim o ON o.id = f.location_orig_id JOIN location_dim d ON d.id = f.location_dest_id
WHERE o.region IS DISTINCT FROM d.region
GROUP BY o.region, d.region
"""

BUSIEST_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_matches DESC, location_id ASC) AS INTEGER) AS rank,
       location_id, region, longitude, latitude, n_matches
FROM (SELECT location_id, region, longitude, latitude, count(*) AS n_matches
      FROM ({MATCHES_SQL}) m GROUP BY location_id, region, longitude, latitude)
ORDER BY rank LIMIT 10
"""

TRIP_DETAILS_SQL = """
SELECT f.id AS fact_id, f.datetime, o.region AS origin_region, o.longitude AS origin_longitude,
       o.latitude AS origin_latitude, d.region AS dest_region, d.longitude AS dest_longitude,
       d.latitude AS dest_latitude, f.datasource_id, s.source_name
FROM trip_fact f LEFT JOIN location_dim o ON o.id = f.location_orig_id
LEFT JOIN location_dim d ON d.id = f.location_dest_id LEFT JOIN source_dim s ON s.id = f.datasource_id
"""

ENDPOINT_OR_JOIN_SQL = f"""
SELECT fact_id, location_id, region, datasource_id, datetime,
       CASE WHEN location_orig_id = location_dest_id THEN 'both'
            WHEN location_orig_id = location_id THEN 'origin' ELSE 'destination' END AS role
FROM ({MATCHES_SQL}) m
"""

SEMI_JOIN_REGIONS_SQL = f"""
SELECT fact_id, datasource_id, datetime, region FROM ({MATCHES_SQL}) m WHERE region IN ({TOP2_SQL})
"""

SORT_TRIPS_DESC_SQL = f"""
SELECT row_number() OVER (ORDER BY datetime DESC NULLS FIRST, region ASC, datasource_id ASC NULLS LAST,
                                   fact_id ASC) AS position, fact_id, datasource_id, region, datetime
FROM ({SEMI_JOIN_REGIONS_SQL}) s ORDER BY position
"""

SORT_REGIONS_ASC_SQL = """
SELECT row_number() OVER (ORDER BY region ASC NULLS LAST) AS position, region
FROM (SELECT DISTINCT region FROM location_dim) ORDER BY position
"""

CTE_CHAIN_SQL = f"""
WITH t AS ({TOP_REGIONS_SQL}), l AS ({LATEST_DATASOURCE_TOP_REGIONS_SQL})
SELECT (SELECT region FROM t WHERE rank = 1) AS first_region,
       (SELECT trip_count FROM t WHERE rank = 1) AS first_count,
       (SELECT region FROM t WHERE rank = 2) AS second_region,
       (SELECT trip_count FROM t WHERE rank = 2) AS second_count,
       (SELECT top_max FROM ({MAX_DATETIME_SQL})) AS max_datetime,
       (SELECT latest_datasource FROM l) AS latest_datasource,
       (SELECT datasource_id FROM l) AS datasource_id,
       (SELECT latest_datetime FROM l) AS latest_datetime
"""

INNER_JOIN_DATASOURCE_SQL = """
SELECT f.id AS fact_id, f.datasource_id, s.source_name, f.datetime
FROM trip_fact f JOIN source_dim s ON s.id = f.datasource_id
"""

FILTER_SCALAR_SUBQUERY_SQL = """
SELECT * FROM trip_fact WHERE datasource_id = (SELECT id FROM source_dim WHERE source_name = 'cheap_mobile')
"""

FILTER_EQUALS_SQL = """
SELECT * FROM location_dim WHERE longitude = '11.20418830157734' AND latitude = '51.33702561843927'
"""

COUNT_MATCHING_SQL = """
SELECT (SELECT count(*) FROM source_dim WHERE source_name = 'cheap_mobile') AS n_sources,
       (SELECT count(*) FROM location_dim WHERE longitude = '11.20418830157734'
                                            AND latitude = '51.33702561843927') AS n_locations
"""

TRIPS_PER_REGION_QUARTER_SQL = """
SELECT l.region, CAST(year(f.datetime) AS INTEGER) AS year, 'Q' || quarter(f.datetime) AS quarter_name,
       count(*) AS n_trips
FROM trip_fact f JOIN location_dim l ON l.id = f.location_orig_id
WHERE f.datetime IS NOT NULL
GROUP BY 1, 2, 3
"""


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint matches per location region."""
    return A.region_counts(given_star(spark, folder))


def top_regions(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The k regions with most endpoint matches."""
    return A.top_regions(given_star(spark, folder), k)


def latest_datasource_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Source of the single latest trip touching the two busiest regions."""
    return A.latest_datasource_top_regions(given_star(spark, folder))


def latest_datasource_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Latest source for each of the two busiest regions."""
    return A.latest_datasource_per_region(given_star(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint matches and latest trip with its source, per region."""
    return A.region_summary(given_star(spark, folder))


def limit_one(spark: SparkSession, folder: str) -> DataFrame:
    """One latest match in the two busiest regions, by the fixed tie rule."""
    return A.limit_one(given_star(spark, folder))


def max_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Latest trip time in the two busiest regions and overall."""
    return A.max_datetime(given_star(spark, folder))


def regions_for_datasource(spark: SparkSession, folder: str, name: str = "cheap_mobile") -> DataFrame:
    """Sorted regions where the named source's trips start or end."""
    return A.regions_for_datasource(given_star(spark, folder), name)


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions some trip starts or ends in."""
    return A.distinct_regions(given_star(spark, folder))


def source_region_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted region list per stored source."""
    return A.source_region_lists(given_star(spark, folder))


def region_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint matches per region and source."""
    return A.region_source_counts(given_star(spark, folder))


def latest_trip_per_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Trip count and latest trip time per stored source."""
    return A.latest_trip_per_datasource(given_star(spark, folder))


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that start and end at the same location."""
    return A.round_trips(given_star(spark, folder))


def cross_region_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per differing (origin region, destination region)."""
    return A.cross_region_trips(given_star(spark, folder))


def busiest_locations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k locations with most endpoint matches."""
    return A.busiest_locations(given_star(spark, folder), k)


def trip_details(spark: SparkSession, folder: str) -> DataFrame:
    """Facts widened with endpoint regions, coordinates and source name."""
    return A.trip_details(given_star(spark, folder))


def endpoint_or_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip paired with each of its endpoint locations."""
    return A.endpoint_or_join(given_star(spark, folder))


def semi_join_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint matches located in the two busiest regions."""
    return A.semi_join_regions(given_star(spark, folder))


def sort_trips_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the two busiest regions, newest first."""
    return A.sort_trips_desc(given_star(spark, folder))


def sort_regions_asc(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored regions in ascending order."""
    return A.sort_regions_asc(given_star(spark, folder))


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """One-row explanation of the latest-source answer."""
    return A.cte_chain(given_star(spark, folder))


def inner_join_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with their source name."""
    return A.inner_join_datasource(given_star(spark, folder))


def filter_scalar_subquery(spark: SparkSession, folder: str, name: str = "cheap_mobile") -> DataFrame:
    """Facts of the one source with the given name."""
    return A.filter_scalar_subquery(given_star(spark, folder), name)


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored locations at the depot's coordinate text."""
    return A.filter_equals(given_star(spark, folder))


def count_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Stored members matching a source name and a point."""
    return A.count_matching(given_star(spark, folder))


def trips_per_region_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Timed trips per origin region and calendar quarter."""
    return A.trips_per_region_quarter(given_star(spark, folder))


def busiest_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest (origin, destination) location pairs."""
    return A.busiest_routes(given_star(spark, folder), k)


def trips_per_source_month(spark: SparkSession, folder: str) -> DataFrame:
    """Timed trips per source and calendar month."""
    return A.trips_per_source_month(given_star(spark, folder))
