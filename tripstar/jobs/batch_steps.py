"""Jobs exposing the steps of loading one delivered batch, read from a folder's trip lines.

Single-batch jobs take ``batch_id``; by default the batch of the earliest delivery. The SQL
constants state each result over the tables ``trip_records``, ``trip_batches``,
``location_dim``, ``source_dim`` and ``trip_fact``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.common import delivered_lines, first_batch, given_star, lines
from tripstar.plans import batch as B

NULL_TOKENS_SQL = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"


def _clean(c: str) -> str:
    return f"CASE WHEN {c} = '' OR {c} IN {NULL_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"


# Every (batch_id, line_no) once, missing-value tokens as NULL.
ALL_LINES_SQL = f"""
SELECT batch_id, line_no, {_clean('region')}, {_clean('origin_coord')}, {_clean('destination_coord')},
       {_clean('datetime')}, {_clean('datasource')}
FROM (SELECT DISTINCT batch_id, line_no, region, origin_coord, destination_coord, datetime, datasource
      FROM trip_records)
"""

# The same lines with their text exactly as delivered.
DELIVERED_LINES_SQL = """
SELECT DISTINCT batch_id, line_no, region, origin_coord, destination_coord, datetime, datasource FROM trip_records
"""


def _as_delivered(sql: str) -> str:
    return sql.replace(ALL_LINES_SQL, DELIVERED_LINES_SQL)


FIRST_BATCH_SQL = "(SELECT batch_id FROM trip_batches ORDER BY received_at, batch_id LIMIT 1)"

BATCH_LINES_SQL = f"SELECT * FROM ({ALL_LINES_SQL}) WHERE batch_id = {FIRST_BATCH_SQL}"

POINT_RE = r"'POINT \(([-\d.]+) ([-\d.]+)\)'"


def _part(col: str, i: int) -> str:
    return f"nullif(regexp_extract({col}, {POINT_RE}, {i}), '')"


TIME_SQL = (
    r"CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') "
    r"THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"
)

PARSED_SQL = f"""
SELECT *, {_part('origin_coord', 1)} AS origin_longitude, {_part('origin_coord', 2)} AS origin_latitude,
          {_part('destination_coord', 1)} AS destin_longitude, {_part('destination_coord', 2)} AS destin_latitude,
          {TIME_SQL} AS parsed_datetime
FROM ({ALL_LINES_SQL})
"""

BATCH_PARSED_SQL = f"SELECT * FROM ({PARSED_SQL}) WHERE batch_id = {FIRST_BATCH_SQL}"

# One row per line and role with the parsed point of that role.
BATCH_ENDS_SQL = f"""
SELECT line_no, 0 AS role, origin_longitude AS longitude, origin_latitude AS latitude, region FROM ({BATCH_PARSED_SQL})
UNION ALL
SELECT line_no, 1 AS role, destin_longitude, destin_latitude, region FROM ({BATCH_PARSED_SQL})
"""

EXTRACT_POINTS_SQL = f"""
SELECT batch_id, line_no, origin_longitude, origin_latitude, destin_longitude, destin_latitude FROM ({PARSED_SQL})
"""

PARSE_TIMESTAMPS_SQL = _as_delivered(f"""
SELECT batch_id, line_no, datetime AS datetime_text, parsed_datetime AS datetime FROM ({PARSED_SQL})
""")

DERIVE_COLUMNS_SQL = _as_delivered(f"""
SELECT batch_id, line_no, region, origin_coord, destination_coord, parsed_datetime AS datetime, datasource,
       origin_longitude, origin_latitude, destin_longitude, destin_latitude
FROM ({PARSED_SQL})
""")


def validate_sql(parsed_sql: str) -> str:
    """(batch_id, line_no, reason) of every broken rule among the parsed lines of ``parsed_sql``."""
    return f"""
WITH p AS ({parsed_sql})
SELECT batch_id, line_no, 'origin_point' AS reason FROM p
 WHERE origin_longitude IS NULL OR origin_latitude IS NULL OR length(origin_longitude) > 25 OR length(origin_latitude) > 25
UNION ALL
SELECT batch_id, line_no, 'destination_point' FROM p
 WHERE destin_longitude IS NULL OR destin_latitude IS NULL OR length(destin_longitude) > 25 OR length(destin_latitude) > 25
UNION ALL SELECT batch_id, line_no, 'datasource_missing' FROM p WHERE datasource IS NULL
UNION ALL SELECT batch_id, line_no, 'datasource_length' FROM p WHERE length(datasource) > 255
UNION ALL SELECT batch_id, line_no, 'region_length' FROM p WHERE length(region) > 100
"""


VALIDATE_TRIP_BATCH_SQL = validate_sql(BATCH_PARSED_SQL)

DISTINCT_DATASOURCES_SQL = _as_delivered(f"""
SELECT row_number() OVER (ORDER BY first_line) AS seen_order, datasource, first_line
FROM (SELECT datasource, min(line_no) AS first_line FROM ({BATCH_LINES_SQL}) GROUP BY datasource)
""")

DISTINCT_POINTS_SQL = _as_delivered(f"""
SELECT CASE WHEN role = 0 THEN 'origin' ELSE 'destination' END AS role, longitude, latitude, region,
       min(line_no) AS first_line
FROM ({BATCH_ENDS_SQL}) GROUP BY 1, 2, 3, 4
""")

UNION_ENDPOINTS_SQL = _as_delivered(f"SELECT line_no, CAST(role AS INTEGER) AS role, longitude, latitude, region FROM ({BATCH_ENDS_SQL})")

FIRST_REGION_PER_POINT_SQL = _as_delivered(f"""
WITH e AS (SELECT * FROM ({BATCH_ENDS_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
w AS (SELECT longitude, latitude, (list(region ORDER BY role, line_no))[1] AS region,
             min(role * 1e12 + line_no) < 1e12 AS by_origin
      FROM e GROUP BY longitude, latitude),
s AS (SELECT longitude, latitude, (list(region ORDER BY id))[1] AS region FROM location_dim
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY longitude, latitude)
SELECT w.longitude, w.latitude,
       CASE WHEN s.longitude IS NOT NULL THEN s.region ELSE w.region END AS region,
       CASE WHEN s.longitude IS NOT NULL THEN 'stored' WHEN by_origin THEN 'origin' ELSE 'destination' END AS winner
FROM w LEFT JOIN s ON s.longitude = w.longitude AND s.latitude = w.latitude
""")

ANTI_JOIN_NEW_MEMBERS_SQL = _as_delivered(f"""
SELECT DISTINCT 'location' AS kind, longitude AS key_1, latitude AS key_2 FROM ({BATCH_ENDS_SQL}) e
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.longitude = e.longitude AND l.latitude = e.latitude)
UNION ALL
SELECT DISTINCT 'source', datasource, NULL FROM ({BATCH_LINES_SQL}) b
WHERE datasource IS NOT NULL AND NOT EXISTS (SELECT 1 FROM source_dim s WHERE s.source_name = b.datasource)
""")

SURROGATE_KEYS_SQL = f"""
SELECT line_no, (SELECT max(id) FROM trip_fact) + row_number() OVER (ORDER BY line_no) AS id FROM ({BATCH_LINES_SQL})
"""

_STORED_PAIRS = "(SELECT longitude, latitude, min(id) AS id FROM location_dim GROUP BY longitude, latitude)"

LOOKUP_ORIGIN_KEY_SQL = f"""
SELECT p.line_no, p.origin_longitude, p.origin_latitude, k.id AS location_orig_id
FROM ({BATCH_PARSED_SQL}) p LEFT JOIN {_STORED_PAIRS} k
  ON k.longitude = p.origin_longitude AND k.latitude = p.origin_latitude
"""

LOOKUP_DESTINATION_KEY_SQL = f"""
SELECT p.line_no, p.destin_longitude, p.destin_latitude, k.id AS location_dest_id
FROM ({BATCH_PARSED_SQL}) p LEFT JOIN {_STORED_PAIRS} k
  ON k.longitude = p.destin_longitude AND k.latitude = p.destin_latitude
"""

LOOKUP_DATASOURCE_KEY_SQL = _as_delivered(f"""
SELECT p.line_no, p.datasource, k.id AS datasource_id
FROM ({BATCH_LINES_SQL}) p LEFT JOIN (SELECT source_name, min(id) AS id FROM source_dim GROUP BY source_name) k
  ON k.source_name = p.datasource
""")

UNION_ALL_SQL = _as_delivered(f"""
SELECT longitude, latitude, region, 'stored' AS origin, id AS seq FROM location_dim
UNION ALL
SELECT longitude, latitude, region, CASE WHEN role = 0 THEN 'origin' ELSE 'destination' END, line_no
FROM ({BATCH_ENDS_SQL})
""")


def _batch(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    return lines(spark, folder, batch_id if batch_id is not None else first_batch(spark, folder))


def _delivered_batch(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    return delivered_lines(spark, folder, batch_id if batch_id is not None else first_batch(spark, folder))


def extract_points(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude text of both points of every delivered line."""
    return B.extract_points(lines(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed start time of every delivered line (NULL when not a valid time)."""
    return B.parse_timestamps(delivered_lines(spark, folder))


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line parsed: coordinate columns and timestamp beside the raw columns."""
    return B.derive_batch(delivered_lines(spark, folder))


def validate_trip_batch(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Broken rules of the lines of one batch."""
    return B.validate_batch(_batch(spark, folder, batch_id))


def distinct_datasources(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Source texts of one batch in order of first appearance."""
    return B.distinct_datasources(_delivered_batch(spark, folder, batch_id))


def distinct_points(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Distinct (role, point, region) triples of one batch."""
    return B.distinct_points(_delivered_batch(spark, folder, batch_id))


def union_endpoints(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Origins and destinations of one batch pooled with their role."""
    return B.union_endpoints(_delivered_batch(spark, folder, batch_id))


def first_region_per_point(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The region each point of one batch keeps, and which writer decided it."""
    return B.first_region_per_point(_delivered_batch(spark, folder, batch_id), given_star(spark, folder).location)


def anti_join_new_members(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Points and source names of one batch the stored dimensions lack."""
    return B.anti_join_new_members(_delivered_batch(spark, folder, batch_id), given_star(spark, folder))


def surrogate_keys(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Fact ids for the lines of one batch, continuing after the largest stored fact id."""
    star = given_star(spark, folder)
    last = star.fact.agg(F.max("id")).scalar()
    return B.surrogate_keys(_batch(spark, folder, batch_id), last)


def lookup_origin_key(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored location id of each line's origin."""
    return B.lookup_origin_key(_batch(spark, folder, batch_id), given_star(spark, folder).location)


def lookup_destination_key(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored location id of each line's destination."""
    return B.lookup_destination_key(_batch(spark, folder, batch_id), given_star(spark, folder).location)


def lookup_datasource_key(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored source id of each line's source name."""
    return B.lookup_datasource_key(_delivered_batch(spark, folder, batch_id), given_star(spark, folder).source)


def union_all(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Stored points stacked with one batch's parsed points, duplicates kept."""
    return B.union_all(_delivered_batch(spark, folder, batch_id), given_star(spark, folder).location)
