"""Integrity jobs over the stored star of a folder, and the cascade delete of members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstar.jobs.common import given_star, warehouse_over
from tripstar.plans import integrity as I

CHECK_NOT_NULL_SQL = """
SELECT 'location_dim' AS table_name, 'id' AS column_name, id AS row_id FROM location_dim WHERE id IS NULL
UNION ALL SELECT 'source_dim', 'id', id FROM source_dim WHERE id IS NULL
UNION ALL SELECT 'trip_fact', 'id', id FROM trip_fact WHERE id IS NULL
UNION ALL SELECT 'trip_fact', 'location_orig_id', id FROM trip_fact WHERE location_orig_id IS NULL
UNION ALL SELECT 'trip_fact', 'location_dest_id', id FROM trip_fact WHERE location_dest_id IS NULL
UNION ALL SELECT 'trip_fact', 'datasource_id', id FROM trip_fact WHERE datasource_id IS NULL
"""

CHECK_MAX_LENGTH_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'location_dim' AS table_name, 'region' AS column_name, id, CAST(length(region) AS INTEGER) AS length
  FROM location_dim WHERE length(region) > 100
  UNION ALL SELECT 'location_dim', 'latitude', id, length(latitude) FROM location_dim WHERE length(latitude) > 25
  UNION ALL SELECT 'location_dim', 'longitude', id, length(longitude) FROM location_dim WHERE length(longitude) > 25
  UNION ALL SELECT 'source_dim', 'source_name', id, length(source_name) FROM source_dim WHERE length(source_name) > 255)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'location_dim' AS table_name, id, count(*) AS n_rows FROM location_dim GROUP BY id
  HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'source_dim', id, count(*) FROM source_dim GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'trip_fact', id, count(*) FROM trip_fact GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT id AS fact_id, 'location_orig_id' AS column_name, location_orig_id AS missing_id FROM trip_fact
  WHERE location_orig_id IS NOT NULL AND location_orig_id NOT IN (SELECT id FROM location_dim WHERE id IS NOT NULL)
UNION ALL SELECT id, 'location_dest_id', location_dest_id FROM trip_fact
  WHERE location_dest_id IS NOT NULL AND location_dest_id NOT IN (SELECT id FROM location_dim WHERE id IS NOT NULL)
UNION ALL SELECT id, 'datasource_id', datasource_id FROM trip_fact
  WHERE datasource_id IS NOT NULL AND datasource_id NOT IN (SELECT id FROM source_dim WHERE id IS NOT NULL)
"""

CHECK_STAR_INTEGRITY_SQL = f"""
SELECT 'not_null' AS rule, 'location_dim' AS table_name,
       (SELECT count(*) FROM ({CHECK_NOT_NULL_SQL}) WHERE table_name = 'location_dim') AS violations
UNION ALL SELECT 'not_null', 'source_dim', (SELECT count(*) FROM ({CHECK_NOT_NULL_SQL}) WHERE table_name = 'source_dim')
UNION ALL SELECT 'not_null', 'trip_fact', (SELECT count(*) FROM ({CHECK_NOT_NULL_SQL}) WHERE table_name = 'trip_fact')
UNION ALL SELECT 'max_length', 'location_dim',
  (SELECT count(*) FROM ({CHECK_MAX_LENGTH_SQL}) WHERE table_name = 'location_dim')
UNION ALL SELECT 'max_length', 'source_dim', (SELECT count(*) FROM ({CHECK_MAX_LENGTH_SQL}) WHERE table_name = 'source_dim')
UNION ALL SELECT 'primary_key', 'location_dim',
  (SELECT count(*) FROM ({CHECK_PRIMARY_KEY_SQL}) WHERE table_name = 'location_dim')
UNION ALL SELECT 'primary_key', 'source_dim', (SELECT count(*) FROM ({CHECK_PRIMARY_KEY_SQL}) WHERE table_name = 'source_dim')
UNION ALL SELECT 'primary_key', 'trip_fact', (SELECT count(*) FROM ({CHECK_PRIMARY_KEY_SQL}) WHERE table_name = 'trip_fact')
UNION ALL SELECT 'foreign_key', 'trip_fact', (SELECT count(*) FROM ({CHECK_FOREIGN_KEYS_SQL}))
UNION ALL SELECT 'natural_key', 'location_dim', (SELECT count(*) FROM (SELECT longitude, latitude FROM location_dim
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
UNION ALL SELECT 'natural_key', 'source_dim', (SELECT count(*) FROM (SELECT source_name FROM source_dim
  WHERE source_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""

# Members removed by the cascade-delete job: the second location and the twelfth source.
CASCADE_LOCATION_IDS = (2,)
CASCADE_SOURCE_IDS = (12,)

CASCADE_DELETE_SQL = """
SELECT * FROM trip_fact
WHERE location_orig_id NOT IN (2) AND location_dest_id NOT IN (2)
  AND (datasource_id IS NULL OR datasource_id NOT IN (12))
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose required key columns are NULL."""
    return I.check_not_null(given_star(spark, folder))


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Stored text longer than its declared length."""
    return I.check_max_length(given_star(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that are NULL or repeated."""
    return I.check_primary_key(given_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys naming no dimension member."""
    return I.check_foreign_keys(given_star(spark, folder))


def check_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per rule and table."""
    return I.star_integrity(given_star(spark, folder))


def cascade_delete(spark: SparkSession, folder: str, location_ids=CASCADE_LOCATION_IDS,
                   source_ids=CASCADE_SOURCE_IDS) -> DataFrame:
    """Remove members and the facts naming them in a writable copy of the star; return the facts left."""
    wh = warehouse_over(spark, folder, "cascade")
    wh.rewrite(I.cascade_delete(wh.star(origins=True), location_ids, source_ids))
    return wh.star().fact
