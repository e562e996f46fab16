"""Loading trip deliveries into the star, as one set-based plan per group of deliveries.

Deliveries are processed in arrival order (received_at, ties by batch_id); a delivery whose
batch_id was processed before is a retry and does nothing; a batch with any invalid line is
rejected whole. Loading batch after batch has a closed form, which this plan computes for
any number of deliveries at once:

* a new source or point is one no stored member and no earlier accepted batch holds; its
  first writer is the least (arrival, batch_id, role, line_no) among its lines, where all
  origins of a batch precede its destinations;
* new members and facts are numbered in that order, continuing after the last issued ids;
* a fact's keys resolve against the final dimensions, since a member never changes once
  written and every point of a batch exists by the time its facts are built.

So no driver-side loop over batches is needed: the same shuffles serve one delivery or
thousands, and the result does not depend on how deliveries are grouped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.points import derive_columns, point_key
from tripstar.functions.timestamps import parse_timestamp
from tripstar.operators.keys import assign_dense_ids, running_offsets
from tripstar.operators.members import new_locations, new_sources, points_of_lines, stored_source_ids
from tripstar.operators.validation import invalid_reasons

# Processing order of lines: the offset of their batch (see batch_offsets), line number.
LINE_ORDER = ["offset", "line_no"]
# What a delivery may tell about its file: its name, its lines, and why it could not be read.
FILE_FACTS = {"file_name": "string", "lines_read": "bigint", "fault": "string"}


def delivery_plan(deliveries: DataFrame, processed: DataFrame) -> DataFrame:
    """Per delivery: whether it loads its batch (``first_of_batch``) and the batch's arrival.

    ``processed`` holds batch_ids handled by earlier loads; their deliveries are retries.
    Deliveries may carry ``FILE_FACTS``.
    """
    per_batch = Window.partitionBy("batch_id").orderBy("received_at", "attempt")
    about = [
        F.col(c) if c in deliveries.columns else F.lit(None).cast(kind).alias(c) for c, kind in FILE_FACTS.items()
    ]
    d = deliveries.select("batch_id", "attempt", "received_at", *about).withColumn("_nth", F.row_number().over(per_batch))
    seen = processed.select("batch_id").distinct().withColumn("_seen", F.lit(True))
    d = d.join(seen, "batch_id", "left")
    arrivals = d.where(F.col("_nth") == 1).select("batch_id", F.col("received_at").alias("arrived_at"))
    return (
        d.join(arrivals, "batch_id", "left")
        .withColumn("first_of_batch", (F.col("_nth") == 1) & F.col("_seen").isNull())
        .drop("_nth", "_seen")
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with their broken rules and their points as short keys: the input every later step of a load reads."""
    parsed = derive_columns(lines).withColumn("parsed_datetime", parse_timestamp("datetime"))
    return parsed.select(
        "batch_id", "line_no", "region", point_key("origin_longitude", "origin_latitude").alias("origin"),
        point_key("destin_longitude", "destin_latitude").alias("destination"), "datasource", "parsed_datetime",
        invalid_reasons(parsed, parsed=True).alias("reasons"),
    )


def batches_with_copies(lines: DataFrame) -> DataFrame:
    """batch_ids of which some line comes more than once. Only line numbers are shuffled for it."""
    times = lines.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return times.where("n > 1").select("batch_id").distinct()


def batch_checks(staged: DataFrame) -> DataFrame:
    """Per batch: lines read, distinct invalid lines, and the range of its line numbers."""
    return staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.size("reasons") > 0, F.lit(1))).alias("invalid_rows"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def numbered_without_gaps(classified: DataFrame) -> Column:
    """True when every loading batch numbers its lines 1..n, so a line's rank is its number."""
    loaded = F.col("status") == "loaded"
    gapless = (F.col("rows_read") == 0) | ((F.col("first_line") == 1) & (F.col("last_line") == F.col("rows_read")))
    return F.coalesce(F.bool_and(F.when(loaded, gapless)), F.lit(True))


def batch_offsets(classified: DataFrame) -> DataFrame:
    """(batch_id, offset) of each loading batch that has lines: how many lines are processed before it.

    No two batches share an offset, so rows that are shuffled carry this one number for their batch and its arrival.
    """
    batches = classified.where("status = 'loaded' and rows_read > 0").select("batch_id", "arrived_at", "rows_read")
    return running_offsets(batches, "rows_read", ["arrived_at", "batch_id"]).select(
        "batch_id", F.col("_offset").alias("offset")
    )


def classify_deliveries(plan: DataFrame, checks: DataFrame, validate: bool = True) -> DataFrame:
    """Add status ('loaded', 'rejected', 'skipped') and the batch counts to each delivery.

    With ``validate`` off every first delivery of a batch loads, invalid lines included
    (their unresolvable keys stay NULL); this serves the single steps of a load.
    A delivery whose file has a fault, or that belongs to no batch, is rejected; ``fault`` tells why.
    """
    d = plan.join(checks, "batch_id", "left").withColumn("rows_read", F.coalesce("rows_read", "lines_read", F.lit(0)))
    d = d.fillna(0, ["invalid_rows"])
    invalid = (F.col("invalid_rows") > 0) if validate else F.lit(False)
    status = (
        F.when(F.col("batch_id").isNull(), F.lit("rejected"))
        .when(~F.col("first_of_batch"), F.lit("skipped"))
        .when(invalid | F.col("fault").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    d = d.withColumn("status", status)
    return d.withColumn("fault", F.when(F.col("status") == "rejected", F.coalesce("fault", F.lit("invalid"))))


def accepted_lines(staged: DataFrame, offsets: DataFrame) -> DataFrame:
    """Lines of the batches that load, with the offset of their batch in place of its id."""
    return staged.join(offsets, "batch_id", "inner").drop("batch_id")


def plan_new_sources(acc: DataFrame, source: DataFrame, last_source_id, offsets: DataFrame) -> DataFrame:
    new = new_sources(acc, source, LINE_ORDER, last_source_id)
    return new.join(offsets, "offset").select("id", "source_name", "batch_id")


def plan_points(acc: DataFrame, location: DataFrame) -> DataFrame:
    return points_of_lines(acc, location, LINE_ORDER)


def plan_new_locations(points: DataFrame, last_location_id, offsets: DataFrame) -> DataFrame:
    new = new_locations(points, LINE_ORDER, last_location_id)
    return new.join(offsets, "offset").select("id", "region", "latitude", "longitude", "batch_id")


def plan_facts(
    acc: DataFrame, points: DataFrame, locations: DataFrame, source: DataFrame, last_fact_id, offsets: DataFrame, gapless: bool
) -> DataFrame:
    """One fact per accepted line: point and source keys, parsed time, dense id in line order.

    ``points`` are those of :func:`plan_points`, ``locations`` the members added for the new ones.
    When batches number their lines without gaps (``gapless``), the id is last id + batch offset +
    line number, so the facts need no ordering shuffle; otherwise ids come from :func:`assign_dense_ids`.
    """
    added = locations.select(point_key("longitude", "latitude").alias("point"), "id")
    # One lookup table serves both roles; joining the same plan twice lets its exchange be reused.
    ids = points.where("id is not null").select("point", "id").unionAll(added)
    o, d = ids.alias("o"), ids.alias("d")
    src = stored_source_ids(source).select(
        F.col("source_name").alias("datasource"), F.col("id").alias("datasource_id")
    )
    lines = acc.select(*LINE_ORDER, "origin", "destination", "datasource", "parsed_datetime")
    # Sources come first: they are few, and their ids are shorter than their names.
    keyed = (
        lines.join(src, "datasource", "left").drop("datasource")
        .join(o, F.col("origin") == F.col("o.point"), "left").withColumn("location_orig_id", F.col("o.id"))
        .drop("origin", F.col("o.point"), F.col("o.id"))
        .join(d, F.col("destination") == F.col("d.point"), "left").withColumn("location_dest_id", F.col("d.id"))
        .drop("destination", F.col("d.point"), F.col("d.id"))
    )
    if gapless:
        facts = keyed.withColumn("id", (F.lit(int(last_fact_id)) + F.col("offset") + F.col("line_no")).cast("bigint"))
    else:
        facts = assign_dense_ids(keyed, LINE_ORDER, last_fact_id)
    return facts.join(offsets, "offset").select(
        "id", "location_orig_id", "location_dest_id", "datasource_id",
        F.col("parsed_datetime").alias("datetime"), "batch_id", "line_no",
    )


def delivery_reports(classified: DataFrame, sources: DataFrame, locations: DataFrame, facts: DataFrame) -> DataFrame:
    """One report row per delivery: status, line counts, members and facts added."""
    src = sources.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_ns"),
        F.transform(F.array_sort(F.collect_list(F.struct("id", "source_name"))), lambda s: s["source_name"]).alias(
            "_names"
        ),
    )
    loc = locations.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_nl"))
    fct = facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_nf"))
    loaded = F.col("status") == "loaded"
    joined = classified.join(src, "batch_id", "left").join(loc, "batch_id", "left").join(fct, "batch_id", "left")
    return joined.select(
        "batch_id",
        "attempt",
        "received_at",
        "status",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
        F.when(loaded, F.coalesce("_ns", F.lit(0))).otherwise(0).cast("bigint").alias("new_sources"),
        F.when(loaded, F.coalesce("_nl", F.lit(0))).otherwise(0).cast("bigint").alias("new_locations"),
        F.when(loaded, F.coalesce("_nf", F.lit(0))).otherwise(0).cast("bigint").alias("facts_added"),
        F.when(loaded & F.col("_names").isNotNull(), F.col("_names"))
        .otherwise(F.array().cast("array<string>"))
        .alias("new_source_names"),
        "file_name",
        "fault",
    )


@dataclass
class LoadOutcome:
    """What one load wrote, read back from storage."""

    load_id: int
    reports: DataFrame
    sources: DataFrame
    locations: DataFrame
    facts: DataFrame
    invalid: DataFrame
