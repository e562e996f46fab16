"""Loading delivered trip files into a writable star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans.loading import LoadOutcome
from tripstar.schemas import RAW_TRIP_COLUMNS
from tripstar.sources.csv import read_trips_csv
from tripstar.sources.records import NULL_TOKENS
from tripstar.sources.warehouse import Warehouse

DELIVERY = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])


def ingest_file(
    wh: Warehouse,
    path: str,
    batch_id: int,
    attempt: int = 1,
    received_at: dt.datetime | None = None,
    validate: bool = True,
    tokens=NULL_TOKENS,
) -> LoadOutcome:
    """Load one trip file as delivery (batch_id, attempt) into ``wh``.

    The whole file is validated before anything is written and rejected on any invalid
    line; a batch_id already loaded or rejected changes nothing (the report says 'skipped').
    ``tokens`` are the field values read as missing (pass a shorter list where, say, ``NA``
    is a real region).
    """
    spark = wh.spark
    raw = read_trips_csv(spark, path, tokens=tokens)
    lines = raw.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.col("src_seq").alias("line_no"), *RAW_TRIP_COLUMNS)
    when = received_at or dt.datetime.now(dt.timezone.utc)
    delivery = spark.createDataFrame([(int(batch_id), int(attempt), when)], DELIVERY)
    return wh.load(lines, delivery, validate=validate, once=True)
