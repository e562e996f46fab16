"""Integrity rules of the stored star, checked as queries over the stored rows.

Parquet tables do not enforce NOT NULL, key or length constraints, so each rule returns
its violations as rows; an empty result means the rule holds. A load can be refused or
flagged from the per-rule counts of :func:`star_integrity`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.schemas import MAX_LENGTHS
from tripstar.session import stored
from tripstar.sources.star import Star

# Stored table names as the checks report them, with their star member.
TABLE_NAMES = {"location": "location_dim", "source": "source_dim", "fact": "trip_fact"}

REQUIRED = {
    "location": ["id"],
    "source": ["id"],
    "fact": ["id", "location_orig_id", "location_dest_id", "datasource_id"],
}

_MEMBER_OF = {"dim_location": "location", "dim_datasource": "source"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _flagged(df: DataFrame, flags: dict) -> DataFrame:
    """Rows with at least one true flag, one output row per (row, true flag) with ``column_name``.

    Every table is scanned once whatever the number of columns checked.
    """
    any_flag = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in flags.values()])
    names = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()]), lambda x: x.isNotNull())
    return df.where(any_flag).withColumn("column_name", F.explode(names))


def check_not_null(star: Star) -> DataFrame:
    """(table_name, column_name, row_id) per stored row and required column holding NULL."""
    parts = []
    for member, cols in REQUIRED.items():
        flagged = _flagged(getattr(star, member), {c: F.col(c).isNull() for c in cols})
        parts.append(
            flagged.select(
                F.lit(TABLE_NAMES[member]).alias("table_name"), "column_name", F.col("id").cast("bigint").alias("row_id")
            )
        )
    return _union(parts)


def check_max_length(star: Star) -> DataFrame:
    """(table_name, column_name, id, length) of stored text longer than its declared length."""
    parts = []
    for table in dict.fromkeys(t for t, _ in MAX_LENGTHS):
        member = _MEMBER_OF[table]
        limits = {c: n for (t, c), n in MAX_LENGTHS.items() if t == table}
        flagged = _flagged(getattr(star, member), {c: F.length(c) > n for c, n in limits.items()})
        length = F.coalesce(*[F.when(F.col("column_name") == c, F.length(c)) for c in limits])
        parts.append(
            flagged.select(
                F.lit(TABLE_NAMES[member]).alias("table_name"), "column_name", "id", length.cast("int").alias("length")
            )
        )
    return _union(parts).distinct()


def check_primary_key(star: Star) -> DataFrame:
    """(table_name, id, n_rows) for ids that are NULL or on two or more rows."""
    parts = []
    for member in ("location", "source", "fact"):
        counts = getattr(star, member).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            counts.where(F.col("id").isNull() | (F.col("n_rows") > 1)).select(
                F.lit(TABLE_NAMES[member]).alias("table_name"), "id", F.col("n_rows").cast("bigint")
            )
        )
    return _union(parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """(fact_id, column_name, missing_id) per fact key naming no dimension member.

    The distinct referenced ids are checked first and the missing ones written out. Their size
    is then known, and as long as they are few the facts are filtered where they lie.
    """
    refs = star.fact.select(
        F.col("id").alias("fact_id"),
        F.explode(
            F.array(
                F.struct(F.lit("location_orig_id").alias("column_name"), F.col("location_orig_id").alias("ref")),
                F.struct(F.lit("location_dest_id").alias("column_name"), F.col("location_dest_id").alias("ref")),
                F.struct(F.lit("datasource_id").alias("column_name"), F.col("datasource_id").alias("ref")),
            )
        ).alias("_r"),
    ).select("fact_id", "_r.column_name", "_r.ref").where(F.col("ref").isNotNull())
    kind = F.when(F.col("column_name") == "datasource_id", F.lit("source")).otherwise(F.lit("location"))
    used = refs.select(kind.alias("kind"), "ref").distinct()
    members = star.location.select(F.lit("location").alias("kind"), F.col("id").alias("ref")).unionByName(
        star.source.select(F.lit("source").alias("kind"), F.col("id").alias("ref"))
    )
    missing = stored(used.join(members, ["kind", "ref"], "left_anti"), "missing-ids")
    return (
        refs.withColumn("kind", kind)
        .join(missing, ["kind", "ref"], "left_semi")
        .select("fact_id", "column_name", F.col("ref").alias("missing_id"))
    )


def natural_key_violations(star: Star) -> tuple[DataFrame, DataFrame]:
    """Location pairs and source names stored on two or more rows."""
    pairs = (
        star.location.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    names = (
        star.source.where(F.col("source_name").isNotNull())
        .groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return pairs, names


# Fixed (rule, table) list of the integrity summary.
RULES = [
    ("not_null", "location_dim"), ("not_null", "source_dim"), ("not_null", "trip_fact"),
    ("max_length", "location_dim"), ("max_length", "source_dim"),
    ("primary_key", "location_dim"), ("primary_key", "source_dim"), ("primary_key", "trip_fact"),
    ("foreign_key", "trip_fact"),
    ("natural_key", "location_dim"), ("natural_key", "source_dim"),
]


def star_integrity(star: Star) -> DataFrame:
    """Violation counts per (rule, table_name) in the fixed order of :data:`RULES`, zeros included."""

    def counted(rule: str, df: DataFrame, table_col: str | None, table: str | None = None) -> DataFrame:
        if table_col is None:
            return df.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "violations"
            )
        return df.groupBy(F.col(table_col).alias("table_name")).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(rule).alias("rule"), "table_name", "violations"
        )

    pairs, names = natural_key_violations(star)
    found = _union([
        counted("not_null", check_not_null(star), "table_name"),
        counted("max_length", check_max_length(star), "table_name"),
        counted("primary_key", check_primary_key(star), "table_name"),
        counted("foreign_key", check_foreign_keys(star), None, "trip_fact"),
        counted("natural_key", pairs, None, "location_dim"),
        counted("natural_key", names, None, "source_dim"),
    ])
    spark = star.fact.sparkSession
    rules = spark.createDataFrame([(i, r, t) for i, (r, t) in enumerate(RULES)], "pos int, rule string, table_name string")
    return (
        rules.join(found, ["rule", "table_name"], "left")
        .select("pos", "rule", "table_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
        .orderBy("pos")
        .drop("pos")
    )


def cascade_delete(star: Star, location_ids=(), source_ids=()) -> Star:
    """The star without the chosen members and every fact that names one of them.

    Ids come as a list, or as a table with an ``id`` column when there are many. Ids of no member still
    remove the facts that name them.
    """
    def table(ids) -> DataFrame:
        if isinstance(ids, DataFrame):
            return ids.select("id").distinct()
        return star.fact.sparkSession.createDataFrame([(int(i),) for i in ids], "id bigint")

    locations, sources = table(location_ids), table(source_ids)
    fact = star.fact
    for key, gone in (("location_orig_id", locations), ("location_dest_id", locations), ("datasource_id", sources)):
        fact = fact.join(gone.select(F.col("id").alias(key)), key, "left_anti")
    return Star(
        location=star.location.join(locations, "id", "left_anti"), source=star.source.join(sources, "id", "left_anti"),
        fact=fact.select(*star.fact.columns),
    )
