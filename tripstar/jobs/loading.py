"""Loading jobs: deliveries of a folder applied to a writable copy of its stored star.

Each job builds a fresh star under the session's ``spark.checkpoint.dir`` whose base is the
folder's stored star (read in place, not copied), loads into it, and returns the rows it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.batch_steps import BATCH_PARSED_SQL, PARSED_SQL
from tripstar.jobs.common import (
    GIVEN_NAMES,
    batch_delivery,
    deliveries,
    empty_warehouse,
    first_batch,
    given_star,
    lines,
    lines_to_load,
    warehouse_over,
)
from tripstar.operators.members import endpoint_rows
from tripstar.plans.loading import LoadOutcome
from tripstar.schemas import FACT_TRIPS, STAR_TABLES, type_name
from tripstar.session import new_scratch_dir
from tripstar.sources.star import read_star
from tripstar.sources.star import table_scan as scan
from tripstar.sources.warehouse import Warehouse

_NEW_SOURCES = f"""
SELECT datasource, min(line_no) AS f FROM ({BATCH_PARSED_SQL})
WHERE datasource IS NOT NULL AND datasource NOT IN (SELECT source_name FROM source_dim WHERE source_name IS NOT NULL)
GROUP BY datasource
"""

UPSERT_DIM_DATASOURCE_SQL = f"""
SELECT (SELECT max(id) FROM source_dim) + row_number() OVER (ORDER BY f) AS id, datasource AS source_name
FROM ({_NEW_SOURCES})
"""

_NEW_ORIGINS = f"""
SELECT origin_longitude AS lon, origin_latitude AS lat, (list(region ORDER BY line_no))[1] AS region,
       min(line_no) AS f
FROM ({BATCH_PARSED_SQL}) p
WHERE origin_longitude IS NOT NULL AND origin_latitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.longitude = p.origin_longitude AND l.latitude = p.origin_latitude)
GROUP BY 1, 2
"""

_NEW_DESTINATIONS = f"""
SELECT destin_longitude AS lon, destin_latitude AS lat, (list(region ORDER BY line_no))[1] AS region,
       min(line_no) AS f
FROM ({BATCH_PARSED_SQL}) p
WHERE destin_longitude IS NOT NULL AND destin_latitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.longitude = p.destin_longitude AND l.latitude = p.destin_latitude)
  AND NOT EXISTS (SELECT 1 FROM ({BATCH_PARSED_SQL}) q
                  WHERE q.origin_longitude = p.destin_longitude AND q.origin_latitude = p.destin_latitude)
GROUP BY 1, 2
"""

UPSERT_ORIGIN_LOCATIONS_SQL = f"""
SELECT (SELECT max(id) FROM location_dim) + row_number() OVER (ORDER BY f) AS id, region, lat AS latitude,
       lon AS longitude
FROM ({_NEW_ORIGINS})
"""

UPSERT_DESTINATION_LOCATIONS_SQL = f"""
SELECT (SELECT max(id) FROM location_dim) + (SELECT count(*) FROM ({_NEW_ORIGINS}))
       + row_number() OVER (ORDER BY f) AS id, region, lat AS latitude, lon AS longitude
FROM ({_NEW_DESTINATIONS})
"""

DIMENSION_APPEND_SQL = f"""
SELECT * FROM location_dim
UNION ALL ({UPSERT_ORIGIN_LOCATIONS_SQL})
UNION ALL ({UPSERT_DESTINATION_LOCATIONS_SQL})
"""

_ALL_POINTS = f"""
(SELECT longitude, latitude, min(id) AS id FROM ({DIMENSION_APPEND_SQL}) GROUP BY longitude, latitude)
"""

_ALL_SOURCES = f"""
(SELECT source_name, min(id) AS id FROM (SELECT * FROM source_dim UNION ALL ({UPSERT_DIM_DATASOURCE_SQL}))
 GROUP BY source_name)
"""

PROJECT_COLUMNS_SQL = f"""
SELECT o.id AS location_orig_id, d.id AS location_dest_id, s.id AS datasource_id, p.parsed_datetime AS datetime
FROM ({BATCH_PARSED_SQL}) p
LEFT JOIN {_ALL_POINTS} o ON o.longitude = p.origin_longitude AND o.latitude = p.origin_latitude
LEFT JOIN {_ALL_POINTS} d ON d.longitude = p.destin_longitude AND d.latitude = p.destin_latitude
LEFT JOIN {_ALL_SOURCES} s ON s.source_name = p.datasource
"""

BUILD_FACT_TRIPS_SQL = f"""
SELECT (SELECT max(id) FROM trip_fact) + row_number() OVER (ORDER BY p.line_no) AS id,
       o.id AS location_orig_id, d.id AS location_dest_id, s.id AS datasource_id, p.parsed_datetime AS datetime
FROM ({BATCH_PARSED_SQL}) p
LEFT JOIN {_ALL_POINTS} o ON o.longitude = p.origin_longitude AND o.latitude = p.origin_latitude
LEFT JOIN {_ALL_POINTS} d ON d.longitude = p.destin_longitude AND d.latitude = p.destin_latitude
LEFT JOIN {_ALL_SOURCES} s ON s.source_name = p.datasource
"""

FACT_APPEND_SQL = f"SELECT * FROM trip_fact UNION ALL ({BUILD_FACT_TRIPS_SQL})"

# Every delivery in arrival order, in closed form: first writers and ids follow
# (arrival, batch_id, role, line_no) over the accepted batches.
ACCEPTED_SQL = f"""
WITH a AS (SELECT batch_id, min(received_at) AS arrived FROM trip_batches GROUP BY batch_id),
p AS (SELECT p.*, a.arrived FROM ({PARSED_SQL}) p JOIN a USING (batch_id)),
bad AS (SELECT DISTINCT batch_id FROM p
        WHERE origin_longitude IS NULL OR origin_latitude IS NULL OR length(origin_longitude) > 25
           OR length(origin_latitude) > 25 OR destin_longitude IS NULL OR destin_latitude IS NULL
           OR length(destin_longitude) > 25 OR length(destin_latitude) > 25 OR datasource IS NULL
           OR length(datasource) > 255 OR length(region) > 100)
SELECT * FROM p WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""

_ALL_ENDS = f"""
SELECT arrived, batch_id, 0 AS role, line_no, origin_longitude AS lon, origin_latitude AS lat, region FROM ({ACCEPTED_SQL})
UNION ALL
SELECT arrived, batch_id, 1, line_no, destin_longitude, destin_latitude, region FROM ({ACCEPTED_SQL})
"""

BACKFILL_STAR_SQL = f"""
SELECT row_number() OVER (ORDER BY k) AS id, region, lat AS latitude, lon AS longitude
FROM (SELECT lon, lat, min((arrived, batch_id, role, line_no)) AS k,
             (list(region ORDER BY arrived, batch_id, role, line_no))[1] AS region
      FROM ({_ALL_ENDS}) GROUP BY lon, lat)
"""

_ALL_NEW_LOCATIONS = f"""
SELECT (SELECT max(id) FROM location_dim) + row_number() OVER (ORDER BY k) AS id, lon, lat
FROM (SELECT lon, lat, min((arrived, batch_id, role, line_no)) AS k FROM ({_ALL_ENDS}) e
      WHERE NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.longitude = e.lon AND l.latitude = e.lat)
      GROUP BY lon, lat)
"""

_ALL_NEW_SOURCES = f"""
SELECT (SELECT max(id) FROM source_dim) + row_number() OVER (ORDER BY k) AS id, datasource, first_batch_id
FROM (SELECT datasource, min((arrived, batch_id, line_no)) AS k,
             (list(batch_id ORDER BY arrived, batch_id, line_no))[1] AS first_batch_id
      FROM ({ACCEPTED_SQL}) x
      WHERE datasource NOT IN (SELECT source_name FROM source_dim WHERE source_name IS NOT NULL)
      GROUP BY datasource)
"""

# New location members of all deliveries with the region and batch of their first writer.
ALL_NEW_LOCATION_ROWS_SQL = f"""
SELECT (SELECT max(id) FROM location_dim) + row_number() OVER (ORDER BY k) AS id, region, lat AS latitude,
       lon AS longitude, first_batch_id
FROM (SELECT lon, lat, min((arrived, batch_id, role, line_no)) AS k,
             (list(region ORDER BY arrived, batch_id, role, line_no))[1] AS region,
             (list(batch_id ORDER BY arrived, batch_id, role, line_no))[1] AS first_batch_id
      FROM ({_ALL_ENDS}) e
      WHERE NOT EXISTS (SELECT 1 FROM location_dim l WHERE l.longitude = e.lon AND l.latitude = e.lat)
      GROUP BY lon, lat)
"""

ALL_NEW_SOURCE_ROWS_SQL = _ALL_NEW_SOURCES

INGEST_ALL_BATCHES_SQL = f"""
WITH pts AS (SELECT longitude AS lon, latitude AS lat, min(id) AS id FROM location_dim GROUP BY 1, 2
             UNION ALL SELECT lon, lat, id FROM ({_ALL_NEW_LOCATIONS})),
src AS (SELECT source_name AS datasource, min(id) AS id FROM source_dim GROUP BY 1
        UNION ALL SELECT datasource, id FROM ({_ALL_NEW_SOURCES}))
SELECT (SELECT max(id) FROM trip_fact) + row_number() OVER (ORDER BY x.arrived, x.batch_id, x.line_no) AS id,
       o.id AS location_orig_id, d.id AS location_dest_id, s.id AS datasource_id, x.parsed_datetime AS datetime
FROM ({ACCEPTED_SQL}) x
LEFT JOIN pts o ON o.lon = x.origin_longitude AND o.lat = x.origin_latitude
LEFT JOIN pts d ON d.lon = x.destin_longitude AND d.lat = x.destin_latitude
LEFT JOIN src s ON s.datasource = x.datasource
"""

# The declared star columns: table, position, name, type, nullable.
CREATE_STAR_TABLES_SQL = """
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM (VALUES
  ('dim_location', 1, 'id', 'bigint', false), ('dim_location', 2, 'region', 'string', true),
  ('dim_location', 3, 'latitude', 'string', true), ('dim_location', 4, 'longitude', 'string', true),
  ('dim_datasource', 1, 'id', 'bigint', false), ('dim_datasource', 2, 'source_name', 'string', true),
  ('dim_time', 1, 'time_id', 'bigint', false), ('dim_time', 2, 'full_date', 'date', false),
  ('dim_time', 3, 'day', 'int', false), ('dim_time', 4, 'month', 'int', false),
  ('dim_time', 5, 'year', 'int', false), ('dim_time', 6, 'quarter', 'int', false),
  ('dim_time', 7, 'week_of_year', 'int', false), ('dim_time', 8, 'day_of_week', 'int', false),
  ('dim_time', 9, 'day_name', 'string', true), ('dim_time', 10, 'month_name', 'string', true),
  ('dim_time', 11, 'quarter_name', 'string', true), ('dim_time', 12, 'fiscal_year', 'int', true),
  ('dim_time', 13, 'fiscal_quarter', 'int', true),
  ('fact_trips', 1, 'id', 'bigint', false), ('fact_trips', 2, 'location_orig_id', 'bigint', false),
  ('fact_trips', 3, 'location_dest_id', 'bigint', false), ('fact_trips', 4, 'datasource_id', 'bigint', false),
  ('fact_trips', 5, 'datetime', 'timestamp_ntz', true)
) t(table_name, position, column_name, data_type, nullable)
"""

TABLE_SCAN_SQL = "SELECT * FROM trip_fact"
RENAME_COLUMNS_SQL = "SELECT id AS location_id, latitude, longitude FROM location_dim"


def _load_batch(spark: SparkSession, folder: str, name: str, batch_id: int | None) -> tuple[Warehouse, LoadOutcome]:
    """Load one batch's lines, without validation, into a writable copy of the star."""
    b = batch_id if batch_id is not None else first_batch(spark, folder)
    wh = warehouse_over(spark, folder, name)
    return wh, wh.load(lines_to_load(spark, folder, b), batch_delivery(spark, folder, b), validate=False)


def _origin_pairs(spark: SparkSession, folder: str, outcome: LoadOutcome) -> DataFrame:
    batch = outcome.reports.select("batch_id")
    ends = endpoint_rows(lines(spark, folder).join(batch, "batch_id", "left_semi"))
    return ends.where(F.col("role") == 0).select("longitude", "latitude").distinct()


def upsert_dim_datasource(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Append the batch's unseen source names to the source dimension; return them."""
    _, out = _load_batch(spark, folder, "upsert-sources", batch_id)
    return out.sources.select("id", "source_name")


def upsert_origin_locations(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Append the batch's unseen points; return those first written by an origin."""
    _, out = _load_batch(spark, folder, "upsert-origins", batch_id)
    origins = _origin_pairs(spark, folder, out)
    return out.locations.join(origins, ["longitude", "latitude"], "left_semi").select(
        "id", "region", "latitude", "longitude"
    )


def upsert_destination_locations(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Append the batch's unseen points; return those only its destinations hold."""
    _, out = _load_batch(spark, folder, "upsert-destinations", batch_id)
    origins = _origin_pairs(spark, folder, out)
    return out.locations.join(origins, ["longitude", "latitude"], "left_anti").select(
        "id", "region", "latitude", "longitude"
    )


def build_fact_trips(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Append one fact per line of the batch; return the appended facts."""
    _, out = _load_batch(spark, folder, "facts", batch_id)
    return out.facts.select(*[f.name for f in FACT_TRIPS.fields])


def project_columns(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The four fact columns of the batch's lines after key lookup."""
    return build_fact_trips(spark, folder, batch_id).select(
        "location_orig_id", "location_dest_id", "datasource_id", "datetime"
    )


def dimension_append(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The location dimension after appending the batch's new points."""
    wh, _ = _load_batch(spark, folder, "dimension-append", batch_id)
    return wh.star().location


def fact_append(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """The fact table after appending the batch's facts."""
    wh, _ = _load_batch(spark, folder, "fact-append", batch_id)
    return wh.star().fact


def ingest_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery in arrival order into a copy of the star; return the appended facts."""
    wh = warehouse_over(spark, folder, "ingest-all")
    out = wh.load(lines_to_load(spark, folder), deliveries(spark, folder))
    return out.facts.select(*[f.name for f in FACT_TRIPS.fields])


def backfill_star(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from empty tables by loading every delivery; return its locations."""
    wh = empty_warehouse(spark, "backfill")
    wh.load(lines_to_load(spark, folder), deliveries(spark, folder))
    return wh.star().location


def create_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing star tables next to the existing ones; describe the declared columns."""
    base = read_star(spark, folder, GIVEN_NAMES, partial=True)
    wh = Warehouse(spark, new_scratch_dir(spark, "create"), base).create(empty_tables=True)
    star = wh.star()
    stored = {
        "dim_location": star.location.schema,
        "dim_datasource": star.source.schema,
        "dim_time": wh.written("dim_time", 0).schema,
        "fact_trips": star.fact.schema,
    }
    rows = []
    for table, declared in STAR_TABLES.items():
        present = {f.name for f in stored[table].fields}
        for pos, field in enumerate(declared.fields, start=1):
            if field.name in present:
                rows.append((table, pos, field.name, type_name(field.dataType), field.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table, whole."""
    return scan(spark, f"{folder}/trip_fact.parquet", [f.name for f in FACT_TRIPS.fields])


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension under its lookup role names."""
    loc = given_star(spark, folder).location
    return loc.select(F.col("id").alias("location_id"), "latitude", "longitude")

