"""What each delivery did to the star, from the reports of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.plans.loading import LoadOutcome
from tripstar.sources.star import Star


def running_totals(reports: DataFrame) -> DataFrame:
    """Loaded batches with totals up to and including each, in order of arrival.

    Totals run over the arrival days first and then within each day, so that no task sees all
    deliveries.
    """
    counts = ["deliveries", "position", "new_sources", "new_locations", "facts_added"]
    dated = reports.withColumns({
        "deliveries": F.lit(1), "position": (F.col("status") == "loaded").cast("int"), "day": F.to_date("received_at"),
    })
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("day").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in counts]
    )
    today = Window.partitionBy("day").orderBy("received_at", "batch_id", "attempt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = dated.select("day", "batch_id", "status", F.col("new_sources").alias("sources_added"),
                          *[F.sum(c).over(today).alias(c) for c in counts])
    return within.where("status = 'loaded'").join(days, "day").select(
        "batch_id", "sources_added", *[(F.col(c) + F.col(f"earlier_{c}")).cast("bigint").alias(c) for c in counts]
    )


def region_growth(before: Star, load: LoadOutcome) -> DataFrame:
    """Sources and, per region, locations that each loaded batch added, with the totals after it."""
    batches = running_totals(load.reports)
    stored = before.source.agg(F.count(F.lit(1))).scalar()
    sources = batches.select(
        "position", "batch_id", F.lit("source").alias("dimension"), F.lit(None).cast("string").alias("region"),
        F.col("sources_added").alias("added"), (F.col("new_sources") + stored).alias("total"),
    )
    added = load.locations.groupBy("batch_id", "region").agg(F.count(F.lit(1)).alias("added"))
    steps = added.join(batches.select("batch_id", "position"), "batch_id").select("position", "batch_id", "region", "added")
    # What was stored before stands at position 0 of its region.
    start = before.location.groupBy("region").agg(F.count(F.lit(1)).alias("added")).select(
        F.lit(0).cast("bigint").alias("position"), F.lit(None).cast("bigint").alias("batch_id"), "region", "added"
    )
    so_far = Window.partitionBy("region").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    locations = start.unionAll(steps).withColumn("total", F.sum("added").over(so_far)).where("position > 0")
    return sources.unionAll(
        locations.select("position", "batch_id", F.lit("location"), "region", "added", "total")
    )


def load_history(before: dict, reports: DataFrame, after: dict) -> DataFrame:
    """One row per change of the star: as found, each loaded batch, and the rewrite that followed.

    ``before`` and ``after`` hold the last issued ids at either end.
    """
    ids = {"last_source_id": "new_sources", "last_location_id": "new_locations", "last_fact_id": "facts_added"}
    text = F.lit(None).cast("string")
    batches = running_totals(reports).select(
        F.col("position").alias("load_id"), F.lit("batch").alias("kind"), F.col("batch_id").cast("string").alias("tag"),
        *[(F.lit(before[k]) + F.col(added)).cast("bigint").alias(k) for k, added in ids.items()],
        F.col("deliveries").alias("deliveries_handled"),
    )

    def end(kind: str, last: dict, load_id, handled) -> DataFrame:
        return reports.agg(load_id.cast("bigint").alias("load_id"), handled.cast("bigint").alias("handled")).select(
            "load_id", F.lit(kind), text, *[F.lit(last[k]).cast("bigint") for k in ids], "handled"
        )

    loaded = F.count(F.when(F.col("status") == "loaded", F.lit(1)))
    found = end("stored", before, F.lit(0), F.lit(0))
    return found.unionAll(batches).unionAll(end("rewrite", after, loaded + 1, F.count(F.lit(1)))).toDF(*batches.columns)
