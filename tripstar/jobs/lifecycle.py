"""Jobs on a star that has taken in every delivery: salvage rejected batches, archive old trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.jobs.batch_steps import PARSED_SQL, validate_sql
from tripstar.jobs.common import deliveries, lines, lines_to_load, warehouse_over
from tripstar.jobs.files import LOADED_STAR_SQL
from tripstar.jobs.loading import ACCEPTED_SQL, INGEST_ALL_BATCHES_SQL
from tripstar.plans import lifecycle as L
from tripstar.sources.warehouse import Warehouse

SALVAGE_BATCHES_SQL = f"""
{LOADED_STAR_SQL},
bad AS (SELECT batch_id, line_no, list(reason ORDER BY reason) AS reasons
        FROM ({validate_sql(f"SELECT * FROM ({PARSED_SQL}) WHERE batch_id IN (SELECT batch_id FROM trip_batches)")}) GROUP BY ALL),
own AS (SELECT DISTINCT ON (batch_id, line_no) * FROM main.trip_records WHERE batch_id IN (SELECT batch_id FROM bad)),
added AS (WITH trip_records AS (SELECT * FROM own ANTI JOIN bad USING (batch_id, line_no)),
          numbered AS (SELECT batch_id, line_no,
                              (SELECT max(id) FROM trip_fact) + row_number() OVER (ORDER BY arrived, batch_id, line_no) AS id
                       FROM ({ACCEPTED_SQL}))
          SELECT * FROM numbered JOIN ({INGEST_ALL_BATCHES_SQL}) USING (id))
SELECT batch_id, line_no, id AS fact_id, location_orig_id, location_dest_id, datasource_id, added.datetime,
       coalesce(reasons, []) AS reasons
FROM own LEFT JOIN added USING (batch_id, line_no) LEFT JOIN bad USING (batch_id, line_no)
"""

EXPIRE_TRIPS_SQL = f"""
{LOADED_STAR_SQL},
kept AS (SELECT * FROM trip_fact WHERE datetime IS NULL OR datetime >= DATE '2021-01-01')
SELECT DISTINCT 'trip_fact' AS table_name, id FROM trip_fact WHERE datetime < DATE '2021-01-01'
UNION ALL SELECT 'location_dim', id FROM location_dim
WHERE id NOT IN (SELECT location_orig_id FROM kept UNION SELECT location_dest_id FROM kept)
UNION ALL SELECT 'source_dim', id FROM source_dim
WHERE id NOT IN (SELECT datasource_id FROM kept WHERE datasource_id IS NOT NULL)
"""


def _loaded(spark: SparkSession, folder: str, name: str) -> Warehouse:
    wh = warehouse_over(spark, folder, name)
    wh.load(lines_to_load(spark, folder), deliveries(spark, folder))
    return wh


def salvage_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery, then the valid lines of the rejected ones; return what became of each of their lines."""
    return L.salvage_batches(_loaded(spark, folder, "salvage"), lines(spark, folder), deliveries(spark, folder))


def expire_trips(spark: SparkSession, folder: str, before: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Load every delivery, then archive the trips before a day and the members only they used; return what went."""
    names = F.create_map(*map(F.lit, (
        "fact_trips", "trip_fact", "dim_location", "location_dim", "dim_datasource", "source_dim"
    )))
    removed = L.expire_trips(_loaded(spark, folder, "expire"), before)
    return removed.select(names[F.col("table_name")].alias("table_name"), "id")
