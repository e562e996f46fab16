"""Declared schemas of the star tables and the raw trip line."""

from pyspark.sql import types as T

RAW_TRIP_COLUMNS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

DIM_LOCATION = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("region", T.StringType(), True),
    T.StructField("latitude", T.StringType(), True),
    T.StructField("longitude", T.StringType(), True),
])

DIM_DATASOURCE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("source_name", T.StringType(), True),
])

DIM_TIME = T.StructType([
    T.StructField("time_id", T.LongType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("quarter", T.IntegerType(), False),
    T.StructField("week_of_year", T.IntegerType(), False),
    T.StructField("day_of_week", T.IntegerType(), False),
    T.StructField("day_name", T.StringType(), True),
    T.StructField("month_name", T.StringType(), True),
    T.StructField("quarter_name", T.StringType(), True),
    T.StructField("fiscal_year", T.IntegerType(), True),
    T.StructField("fiscal_quarter", T.IntegerType(), True),
])

FACT_TRIPS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("location_orig_id", T.LongType(), False),
    T.StructField("location_dest_id", T.LongType(), False),
    T.StructField("datasource_id", T.LongType(), False),
    T.StructField("datetime", T.TimestampNTZType(), True),
])

# Star tables in creation order.
STAR_TABLES = {
    "dim_location": DIM_LOCATION,
    "dim_datasource": DIM_DATASOURCE,
    "dim_time": DIM_TIME,
    "fact_trips": FACT_TRIPS,
}

# Declared text lengths (VARCHAR sizes) of the stored star.
MAX_LENGTHS = {
    ("dim_location", "region"): 100,
    ("dim_location", "latitude"): 25,
    ("dim_location", "longitude"): 25,
    ("dim_datasource", "source_name"): 255,
}

# Required (NOT NULL) key columns checked on stored rows.
REQUIRED_COLUMNS = {
    "dim_location": ["id"],
    "dim_datasource": ["id"],
    "fact_trips": ["id", "location_orig_id", "location_dest_id", "datasource_id"],
}

FACT_COLUMNS = [f.name for f in FACT_TRIPS.fields]
LOCATION_COLUMNS = [f.name for f in DIM_LOCATION.fields]
SOURCE_COLUMNS = [f.name for f in DIM_DATASOURCE.fields]
TIME_COLUMNS = [f.name for f in DIM_TIME.fields]


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a column type, as the star's declared schema writes it."""
    return data_type.simpleString()
