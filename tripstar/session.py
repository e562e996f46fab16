"""Session settings and the shared scratch folder for written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the jobs are written for: adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only when its measured size is under the threshold) and splits
# skewed shuffle partitions; timestamps are shown in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tripstar", **conf) -> SparkSession:
    """Create (or return) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write intermediate tables there."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/tripstar-{name}-{uuid.uuid4().hex[:12]}"


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows that Spark knows to be empty, so that joins with it, or its union, are planned as small."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and Spark knows their size.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
