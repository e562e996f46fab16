"""Jobs over the delivered lines and the delivery log of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.batch_steps import ALL_LINES_SQL, DELIVERED_LINES_SQL, PARSED_SQL, TIME_SQL
from tripstar.jobs.common import delivered_lines, deliveries, given_star, lines
from tripstar.plans import deliveries as D

_ENDS_SQL = f"""
SELECT batch_id, line_no, region, origin_longitude AS longitude, origin_latitude AS latitude FROM ({PARSED_SQL})
UNION ALL
SELECT batch_id, line_no, region, destin_longitude, destin_latitude FROM ({PARSED_SQL})
"""

_POINTS_SQL = f"SELECT * FROM ({_ENDS_SQL}) WHERE longitude IS NOT NULL AND latitude IS NOT NULL"

REGION_CONFLICTS_SQL = f"""
WITH s AS (SELECT longitude, latitude, min(id) AS location_id FROM location_dim
           WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY longitude, latitude),
sr AS (SELECT s.location_id, s.longitude, s.latitude, l.region AS stored_region FROM s JOIN location_dim l ON l.id = s.location_id)
SELECT sr.location_id, sr.stored_region, p.region AS reported_region, count(*) AS n_endpoints
FROM ({_POINTS_SQL}) p JOIN sr ON sr.longitude = p.longitude AND sr.latitude = p.latitude
WHERE p.region IS DISTINCT FROM sr.stored_region
GROUP BY 1, 2, 3
"""

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT region, origin_coord, destination_coord, datetime, datasource, count(*) AS n_lines,
       count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch_id,
       min(line_no) FILTER (WHERE batch_id = (SELECT min(batch_id) FROM ({DELIVERED_LINES_SQL}) y
           WHERE y.region IS NOT DISTINCT FROM x.region AND y.origin_coord IS NOT DISTINCT FROM x.origin_coord
             AND y.destination_coord IS NOT DISTINCT FROM x.destination_coord
             AND y.datetime IS NOT DISTINCT FROM x.datetime AND y.datasource IS NOT DISTINCT FROM x.datasource))
         AS first_line_no
FROM ({DELIVERED_LINES_SQL}) x
GROUP BY region, origin_coord, destination_coord, datetime, datasource
HAVING count(*) >= 2
"""

SOURCE_FIRST_SEEN_SQL = f"""
WITH a AS (SELECT batch_id, min(received_at) AS received_at FROM trip_batches GROUP BY batch_id),
l AS (SELECT x.datasource, x.batch_id, a.received_at FROM ({ALL_LINES_SQL}) x LEFT JOIN a USING (batch_id)
      WHERE x.datasource IS NOT NULL)
SELECT datasource, min(received_at) AS first_received_at,
       (list(batch_id ORDER BY received_at, batch_id))[1] AS first_batch_id, count(*) AS n_lines,
       datasource IN (SELECT source_name FROM source_dim WHERE source_name IS NOT NULL) AS stored
FROM l GROUP BY datasource
"""

_UTC_TIME_SQL = TIME_SQL.replace("try_strptime(datetime, '%Y-%m-%d %H:%M:%S')",
                                 "timezone('UTC', try_strptime(datetime, '%Y-%m-%d %H:%M:%S'))")

LATE_TRIP_ROWS_SQL = f"""
WITH a AS (SELECT batch_id, min(received_at) AS arrived_at FROM trip_batches GROUP BY batch_id),
t AS (SELECT batch_id, line_no, {TIME_SQL} AS datetime, {_UTC_TIME_SQL} AS at FROM ({ALL_LINES_SQL}))
SELECT t.batch_id, t.line_no, t.datetime,
       CAST(floor((epoch_us(a.arrived_at) - epoch_us(t.at)) / 1000000) AS BIGINT) AS lag_seconds
FROM t JOIN a USING (batch_id)
WHERE t.at IS NOT NULL AND epoch_us(a.arrived_at) - epoch_us(t.at) > 86400000000
"""

DELIVERY_STATUS_SQL = """
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY received_at, attempt) AS nth,
         first(batch_id) OVER (PARTITION BY file_name ORDER BY received_at, attempt, batch_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS file_first
  FROM trip_batches)
SELECT batch_id, attempt, received_at, file_name,
       CASE WHEN nth > 1 THEN 'retry' WHEN file_first <> batch_id THEN 'reload' ELSE 'first' END AS kind,
       CASE WHEN nth = 1 AND file_first <> batch_id THEN file_first END AS earlier_batch_id
FROM d
"""


def region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Where delivered lines report another region than the one stored for their point."""
    return D.region_conflicts(lines(spark, folder), given_star(spark, folder).location)


def duplicate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Line contents delivered more than once."""
    return D.duplicate_trip_rows(delivered_lines(spark, folder))


def source_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival, line count and stored flag of every delivered source text."""
    return D.source_first_seen(lines(spark, folder), deliveries(spark, folder), given_star(spark, folder).source)


def late_trip_rows(spark: SparkSession, folder: str, lag: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Lines starting more than ``lag`` (default one day) before their batch arrived."""
    return D.late_trip_rows(lines(spark, folder), deliveries(spark, folder), lag)


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """First load, retry or reload, per delivery."""
    return D.delivery_status(deliveries(spark, folder))


def approx_distinct_points_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct delivered points per reported region."""
    return D.approx_distinct_points_per_region(lines(spark, folder))


def approx_busiest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points carrying at least one percent of all delivered endpoints."""
    return D.approx_busiest_points(lines(spark, folder))
