"""What becomes of trips over time: rejected batches are salvaged, old trips go to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.validation import invalid_reasons
from tripstar.session import stored
from tripstar.sources.star import Star
from tripstar.sources.warehouse import Warehouse


def salvage_batches(wh: Warehouse, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Load the valid lines of every batch rejected for invalid ones; return all lines of these batches.

    ``lines`` and ``deliveries`` are the delivered ones, as ``Warehouse.load`` takes them. A valid line comes
    back with the fact it became, an invalid one with its ``reasons``; the latter also go to the side table
    ``quarantined_lines``. The batches count as loaded from then on, so a second run finds nothing to do.
    """
    rejected = stored(wh.rejected_batches(), "rejected-batches")
    own = lines.join(rejected, "batch_id", "left_semi")
    checked = stored(own.withColumn("reasons", F.sort_array(invalid_reasons(own))), "lines-to-salvage")
    # The load below takes the next version. Until it is committed, nobody reads that version's side tables.
    aside = wh.side_path("quarantined_lines", wh.last_commit().load_id + 1)
    checked.where("size(reasons) > 0").write.mode("overwrite").parquet(aside)
    valid = checked.where("size(reasons) = 0").drop("reasons")
    load = wh.load(valid, deliveries.join(rejected, "batch_id", "left_semi"), rejected_too=True)
    facts = load.facts.select(
        "batch_id", "line_no", F.col("id").alias("fact_id"), "location_orig_id", "location_dest_id", "datasource_id",
        F.col("datetime").alias("started_at"),
    )
    return checked.select("batch_id", "line_no", "reasons").join(facts, ["batch_id", "line_no"], "left").select(
        *facts.columns[:-1], F.col("started_at").alias("datetime"), "reasons"
    )


def expire_trips(wh: Warehouse, before: dt.date) -> DataFrame:
    """Move trips that started before a day to the archive, with all members that no other trip names.

    Returns ``table_name, id`` of what was removed. Trips without a time stay. The removed rows are kept
    whole in the side tables ``expired_fact_trips``, ``expired_dim_location`` and ``expired_dim_datasource``.
    Batches still count as loaded, and removed ids are not issued again.
    """
    commit = wh.last_commit()
    star = wh.star(commit, origins=True)
    old = F.coalesce(F.col("datetime") < F.lit(before).cast("timestamp_ntz"), F.lit(False))
    left = star.fact.where(~old)
    # One pass over the facts gives both kinds of members still in use.
    named = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.col(key).alias("id")) for table, key in (
            ("dim_location", "location_orig_id"), ("dim_location", "location_dest_id"), ("dim_datasource", "datasource_id")
        )
    ]))
    used = stored(left.select(named.alias("member")).select("member.*").distinct(), "members-in-use")

    def marked(members: DataFrame, table: str) -> DataFrame:
        # Written once, as both the archive and the star that is left are taken from these rows.
        in_use = used.where(F.col("table_name") == table).select("id", F.lit(True).alias("in_use"))
        return stored(members.join(in_use, "id", "left"), "members-by-use")

    location, source = marked(star.location, "dim_location"), marked(star.source, "dim_datasource")
    expired = {
        "fact_trips": star.fact.where(old),
        "dim_location": location.where("in_use is null").drop("in_use"),
        "dim_datasource": source.where("in_use is null").drop("in_use"),
    }
    removed = None
    for table, rows in expired.items():
        path = wh.side_path(f"expired_{table}", commit.load_id + 1)
        rows.write.mode("overwrite").parquet(path)
        expired[table] = wh.spark.read.schema(rows.schema).parquet(path)
        ids = expired[table].select(F.lit(table).alias("table_name"), "id").distinct()
        removed = ids if removed is None else removed.unionAll(ids)
    if removed.isEmpty():
        wh.mark("expire")
    else:
        wh.rewrite(Star(
            location=location.where("in_use").drop("in_use"), source=source.where("in_use").drop("in_use"),
            fact=left,
        ), "expire")
    return removed
