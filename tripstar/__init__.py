"""tripstar: load vehicle-trip deliveries into a star schema and analyse it with Spark.

Raw trip files (region, WKT origin and destination, start time, reporting source) are
parsed, checked and appended to a location dimension, a source dimension and a trip fact
table with dense surrogate keys. A calendar dimension, integrity checks and the analytical
questions (busiest regions, latest source there, regions per source) run on the stored star.

Every operator is a function over DataFrames; only ``sources`` and the loaders touch storage.
"""

__version__ = "0.1.0"
