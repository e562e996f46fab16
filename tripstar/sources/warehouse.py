"""A writable star: base tables plus loads written as partitions, published by a commit log.

Layout under ``root``::

    dim_location/load_id=N/    dim_datasource/load_id=N/    fact_trips/load_id=N/
    dim_time/load_id=N/        load_log/load_id=N/          invalid_lines/load_id=N/
    staging/load_id=N/         points/load_id=N/            removed_rows/load_id=N/
    copied_batches/load_id=N/
    commits/load_id=N/         one row per finished load, written last

Load N overwrites its own partitions, so a load that died half-way is simply redone: its
partial partitions are invisible (readers take ``load_id <= last commit``) and replaced.
The commit row carries the last issued ids, so ids removed by a cascade delete are never
issued again. A rewrite (cascade delete, repair, undone load, compaction) stores whole new table versions in its partition
and readers start from the latest rewrite. A load may carry a tag (a stream's micro-batch
id); a tag already committed makes the load a no-op, so a replayed micro-batch changes
nothing. Tables derived from the star (such as a streaming summary) are versioned by load
in the same way. One writer at a time is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tripstar.plans import calendar as C
from tripstar.plans import loading as L
from tripstar.schemas import DIM_DATASOURCE, DIM_LOCATION, DIM_TIME, FACT_COLUMNS, FACT_TRIPS, LOCATION_COLUMNS, SOURCE_COLUMNS
from tripstar.session import no_rows
from tripstar.sources.star import Star

LOAD_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("invalid_rows", T.LongType()),
    T.StructField("new_sources", T.LongType()),
    T.StructField("new_locations", T.LongType()),
    T.StructField("facts_added", T.LongType()),
    T.StructField("new_source_names", T.ArrayType(T.StringType())),
    T.StructField("file_name", T.StringType()),
    T.StructField("fault", T.StringType()),  # why a delivery was rejected
])

INVALID_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("last_location_id", T.LongType()),
    T.StructField("last_source_id", T.LongType()),
    T.StructField("last_fact_id", T.LongType()),
    T.StructField("action", T.StringType()),  # what the star was changed for, as its history tells it
])

CALENDAR = "calendar"  # kind of a commit that replaces the calendar
DERIVED = "load with derived tables"  # kind of a commit that also publishes such tables

# Stored tables: dimensions and facts carry the batch that added each row, and facts their line in it.
# Rewrites keep both; they are NULL for rows that no load added.
_BATCH, _LINE = T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.LongType())
TABLES = {
    "dim_location": T.StructType([*DIM_LOCATION.fields, _BATCH]),
    "dim_datasource": T.StructType([*DIM_DATASOURCE.fields, _BATCH]),
    "fact_trips": T.StructType([*FACT_TRIPS.fields, _BATCH, _LINE]),
    "dim_time": DIM_TIME,
    "load_log": LOAD_LOG,
    "invalid_lines": INVALID_LINES,
    "commits": COMMITS,
}


@dataclass
class Commit:
    load_id: int
    rewrite_id: int | None
    last_location_id: int
    last_source_id: int
    last_fact_id: int


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("load_id", T.IntegerType())])


class Warehouse:
    """A star under ``root``; ``base`` is an optional stored star read in place as load 0."""

    def __init__(self, spark: SparkSession, root: str, base: Star | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    # ---- storage helpers -------------------------------------------------------------
    def _path(self, table: str, load_id: int | None = None) -> str:
        p = f"{self.root}/{table}"
        return p if load_id is None else f"{p}/load_id={load_id}"

    def _write(self, df: DataFrame, table: str, load_id: int) -> None:
        cols = [f.name for f in TABLES[table].fields]
        df.select(*cols).write.mode("overwrite").option("compression", "zstd").parquet(self._path(table, load_id))

    def _read_all(self, table: str) -> DataFrame:
        schema = _with_load(TABLES[table])
        try:
            return self.spark.read.schema(schema).option("basePath", self._path(table)).parquet(self._path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # No load has written this table yet.
            return no_rows(self.spark, schema)

    def _read(self, table: str, first: int, last: int) -> DataFrame:
        return self._read_all(table).where(F.col("load_id").between(first, last))

    def _read_since(self, table: str, first: int, last: int) -> DataFrame:
        """As ``_read``, but only the files of these loads are listed, not those of the whole history."""
        loads = ",".join(map(str, range(first, last + 1)))
        schema = _with_load(TABLES[table])
        try:
            return self.spark.read.schema(schema).option("basePath", self._path(table)).parquet(
                f"{self._path(table)}/load_id={{{loads}}}"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return no_rows(self.spark, schema)

    def exists(self) -> bool:
        # Resolving the commit log fails at analysis, without a job, when it is absent.
        try:
            self.spark.read.parquet(self._path("commits"))
            return True
        except AnalysisException as error:
            # The second condition is a folder without a finished file: creation was cut off.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    # ---- lifecycle ---------------------------------------------------------------------
    def create(self, empty_tables: bool = False) -> "Warehouse":
        """Commit load 0 with the base star's last ids.

        Tables otherwise appear with the first load that writes them; ``empty_tables`` writes those that
        the base star lacks (all, without a base), and the calendar, empty and typed right away.
        """
        if self.exists():
            return self
        if empty_tables:
            b = self.base
            found = {"dim_location": b and b.location, "dim_datasource": b and b.source, "fact_trips": b and b.fact, "dim_time": None}
            for table, rows in found.items():
                if rows is None:
                    self._write(no_rows(self.spark, TABLES[table]), table, 0)
        if self.base is not None:
            ids = last_ids(self.base)
        else:
            ids = {"last_location_id": 0, "last_source_id": 0, "last_fact_id": 0}
        self._commit(0, "create", ids, action="stored")
        return self

    def _commit(self, load_id: int, kind: str, ids: dict, tag: str | None = None, action: str | None = None) -> None:
        last = [int(ids[k]) for k in ("last_location_id", "last_source_id", "last_fact_id")]
        self._write(self.spark.createDataFrame([(kind, tag, *last, action or kind)], COMMITS), "commits", load_id)

    def last_commit(self, version: int | None = None) -> Commit:
        """The latest commit (up to ``version``): one aggregate, so the log never comes to the driver whole."""
        log = self._read_all("commits")
        if version is not None:
            log = log.where(F.col("load_id") <= version)
        row = log.agg(
            F.max("load_id").alias("load_id"),
            F.max(F.when(F.col("kind") == "rewrite", F.col("load_id"))).alias("rewrite_id"),
            F.max_by(F.struct("last_location_id", "last_source_id", "last_fact_id"), "load_id").alias("ids"),
        ).first()
        return Commit(
            load_id=row.load_id,
            rewrite_id=row.rewrite_id,
            last_location_id=row.ids.last_location_id,
            last_source_id=row.ids.last_source_id,
            last_fact_id=row.ids.last_fact_id,
        )

    def committed_tag(self, tag: str) -> bool:
        """Whether a load with this tag was committed."""
        return not self._read_all("commits").where(F.col("tag") == F.lit(tag)).isEmpty()

    # ---- reading -----------------------------------------------------------------------
    def _table(self, table: str, base_df: DataFrame | None, columns: list[str], commit: Commit) -> DataFrame:
        first = commit.rewrite_id if commit.rewrite_id is not None else 0
        written = self._read_since(table, first, commit.load_id).select(*columns)
        if commit.rewrite_id is None and base_df is not None:
            origin = {f.name: F.lit(None).cast(f.dataType) for f in (_BATCH, _LINE) if f.name in columns}
            return base_df.withColumns(origin).select(*columns).unionByName(written)
        return written

    def star(self, commit: Commit | None = None, origins: bool = False) -> Star:
        """The star as of ``commit`` (default: the latest).

        With ``origins``, rows carry the ``batch_id`` that added them and facts their ``line_no`` in it.
        """
        commit = commit or self.last_commit()

        def table(name: str, base: DataFrame | None, plain: list[str]) -> DataFrame:
            return self._table(name, base, TABLES[name].fieldNames() if origins else plain, commit)

        b = self.base
        return Star(
            location=table("dim_location", b and b.location, LOCATION_COLUMNS),
            source=table("dim_datasource", b and b.source, SOURCE_COLUMNS),
            fact=table("fact_trips", b and b.fact, FACT_COLUMNS),
        )

    def load_log(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.last_commit()
        return self._read("load_log", 0, commit.load_id)

    def invalid_lines(self, commit: Commit | None = None) -> DataFrame:
        commit = commit or self.last_commit()
        return self._read("invalid_lines", 0, commit.load_id).drop("load_id")

    def processed_batches(self, commit: Commit | None = None) -> DataFrame:
        """batch_ids loaded or rejected so far and not taken back: a later delivery of them is a retry."""
        return self._batch_status(commit).where(F.col("status") != "undone").select("batch_id")

    def _batch_status(self, commit: Commit | None) -> DataFrame:
        handled = self.load_log(commit).where(F.col("status") != "skipped")
        return handled.groupBy("batch_id").agg(F.max_by("status", "load_id").alias("status"))

    def rejected_batches(self, commit: Commit | None = None) -> DataFrame:
        """batch_ids last rejected for invalid lines, not for a file that could not be read."""
        handled = self.load_log(commit).where(F.col("status") != "skipped")
        latest = handled.groupBy("batch_id").agg(F.max_by(F.struct("status", "fault"), "load_id").alias("last"))
        return latest.where("last.status = 'rejected' and coalesce(last.fault, 'invalid') = 'invalid'").select("batch_id")

    def written(self, table: str, load_id: int) -> DataFrame:
        return self._read(table, load_id, load_id).drop("load_id")

    def appended_facts(self, commit: Commit | None = None) -> DataFrame:
        """Facts written by loads since the latest rewrite (or since creation), as of ``commit``.

        A rewrite folds earlier loads into its new table version, so their facts count as
        stored from then on.
        """
        commit = commit or self.last_commit()
        first = 1 if commit.rewrite_id is None else commit.rewrite_id + 1
        return self._read("fact_trips", first, commit.load_id).where(F.col("batch_id").isNotNull()).drop("load_id")

    def side_path(self, name: str, load_id: int | None = None) -> str:
        """Path of a table derived from the star and versioned by load (see ``side_table``)."""
        return self._path(name, load_id)

    def side_table(self, name: str, schema: T.StructType, commit: Commit) -> tuple[int | None, DataFrame | None]:
        """The latest version of a derived table as of ``commit``: its load and its rows, or neither.

        Only loads committed together with derived tables count, so what a load left behind that
        died before its commit is never read.
        """
        derived = self._read("commits", 0, commit.load_id).where(F.col("kind") == DERIVED)
        version = derived.agg(F.max("load_id")).first()[0]
        if version is None:
            return None, None
        return version, self.spark.read.schema(schema).parquet(self.side_path(name, version))

    def loaded_facts(self, first: int, last: int) -> DataFrame:
        """Facts written by the loads ``first`` to ``last``."""
        return self._read("fact_trips", first, last).select(*FACT_COLUMNS)

    # ---- loading -----------------------------------------------------------------------
    def load(
        self,
        lines: DataFrame,
        deliveries: DataFrame,
        validate: bool = True,
        tag: str | None = None,
        before_commit=None,
        rejected_too: bool = False,
        once: bool = False,
    ) -> L.LoadOutcome | None:
        """Apply ``deliveries`` (batch_id, attempt, received_at) with their ``lines`` in arrival order.

        A batch with an invalid line is rejected whole unless ``validate`` is off. A load with
        a ``tag`` already committed (a replayed micro-batch) does nothing and returns None.
        ``before_commit(outcome)`` runs after all rows are written and before the commit, so
        tables derived from the load are published together with it. A batch handled before is
        skipped; with ``rejected_too``, one that was rejected gets another try. ``lines`` may hold copies
        of a line; ``once`` tells that they hold none, which saves looking for them.
        """
        if tag is not None and self.committed_tag(tag):
            return None
        commit = self.last_commit()
        load_id = commit.load_id + 1
        star = self.star(commit)

        processed = self.processed_batches(commit)
        if rejected_too:
            processed = processed.join(self.rejected_batches(commit), "batch_id", "left_anti")
        plan = L.delivery_plan(deliveries, processed)
        batches = plan.select("batch_id").distinct()
        staged_path = self._path("staging", load_id)
        # Deduplicated, parsed lines are written once and re-read by every step below.
        own = lines.join(batches, "batch_id", "left_semi")
        copied = None if once else self._copied_batches(own, load_id)
        to_stage = L.stage_lines(own if once else own.join(copied, "batch_id", "left_anti"))
        to_stage.write.mode("overwrite").option("compression", "zstd").parquet(staged_path)
        if copied is not None and not copied.isEmpty():
            # Only batches that hold copies are shuffled to drop them.
            rest = L.stage_lines(own.join(copied, "batch_id", "left_semi")).dropDuplicates(["batch_id", "line_no"])
            rest.write.mode("append").option("compression", "zstd").parquet(staged_path)
        staged = self.spark.read.schema(to_stage.schema).parquet(staged_path)

        # One small row per delivery, read by every step below: computed once and kept.
        classified = L.classify_deliveries(plan, L.batch_checks(staged), validate).cache()
        classified.count()
        to_check = classified.where(F.col("first_of_batch")).select("batch_id")
        invalid = (
            staged.join(to_check, "batch_id", "left_semi")
            .select("batch_id", "line_no", F.explode("reasons").alias("reason"))
        )
        self._write(invalid, "invalid_lines", load_id)

        # Kept too, so that Spark knows how few these are and need not shuffle the lines to meet them.
        offsets = L.batch_offsets(classified).cache()
        offsets.count()
        acc = L.accepted_lines(staged, offsets)
        self._write(L.plan_new_sources(acc, star.source, commit.last_source_id, offsets), "dim_datasource", load_id)
        sources = self.written("dim_datasource", load_id)
        # Written, since numbering the new points and looking up all of them both start from these rows.
        to_find = L.plan_points(acc, star.location)
        points_path = self._path("points", load_id)
        to_find.write.mode("overwrite").option("compression", "zstd").parquet(points_path)
        points = self.spark.read.schema(to_find.schema).parquet(points_path)
        self._write(L.plan_new_locations(points, commit.last_location_id, offsets), "dim_location", load_id)
        locations = self.written("dim_location", load_id)

        all_sources = star.source.unionByName(sources.select(*SOURCE_COLUMNS))
        gapless = classified.agg(L.numbered_without_gaps(classified)).first()[0]
        facts = L.plan_facts(acc, points, locations, all_sources, commit.last_fact_id, offsets, gapless)
        self._write(facts, "fact_trips", load_id)
        facts = self.written("fact_trips", load_id)

        self._write(L.delivery_reports(classified, sources, locations, facts), "load_log", load_id)
        counts = (
            self.written("load_log", load_id)
            .agg(F.sum("new_locations").alias("l"), F.sum("new_sources").alias("s"), F.sum("facts_added").alias("f"))
            .first()
        )
        outcome = L.LoadOutcome(
            load_id=load_id,
            reports=self.written("load_log", load_id),
            sources=sources,
            locations=locations,
            facts=facts,
            invalid=self.written("invalid_lines", load_id),
        )
        if before_commit is not None:
            before_commit(outcome)
        classified.unpersist()
        offsets.unpersist()
        self._commit(
            load_id,
            "load" if before_commit is None else DERIVED,
            {
                "last_location_id": commit.last_location_id + (counts.l or 0),
                "last_source_id": commit.last_source_id + (counts.s or 0),
                "last_fact_id": commit.last_fact_id + (counts.f or 0),
            },
            tag,
            "load",
        )
        return outcome

    def _copied_batches(self, lines: DataFrame, load_id: int) -> DataFrame:
        """Written, so that Spark knows how few these are and need not shuffle the lines to meet them."""
        path = self._path("copied_batches", load_id)
        L.batches_with_copies(lines).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(lines.select("batch_id").schema).parquet(path)

    def rewrite(self, star: Star, action: str = "rewrite") -> int:
        """Store ``star`` as the new full version of all three tables, keeping the last issued ids.

        Pass tables read with ``origins``, so that later steps still know which batch added a row; rows
        without these columns count as found.
        """
        return self._rewrite(star, self.spark.createDataFrame([], "batch_id bigint, status string"), action)

    def _rewrite(self, star: Star, log: DataFrame, action: str) -> int:
        """``log`` holds (batch_id, status) of batches that count differently from now on."""
        commit = self.last_commit()
        load_id = commit.load_id + 1
        for name, rows in (("dim_location", star.location), ("dim_datasource", star.source), ("fact_trips", star.fact)):
            lacking = {f.name: F.lit(None).cast(f.dataType) for f in TABLES[name].fields if f.name not in rows.columns}
            self._write(rows.withColumns(lacking), name, load_id)
        lacking = {f.name: F.lit(None).cast(f.dataType) for f in LOAD_LOG.fields if f.name not in log.columns}
        self._write(log.withColumns(lacking), "load_log", load_id)
        self._write(no_rows(self.spark, INVALID_LINES), "invalid_lines", load_id)
        self._commit(load_id, "rewrite", vars(commit), action=action)
        return load_id

    def mark(self, action: str) -> int:
        """Record a step of the star's upkeep that changed nothing."""
        commit = self.last_commit()
        self._commit(commit.load_id + 1, "mark", vars(commit), action=action)
        return commit.load_id + 1

    def roll_back(self, version: int) -> int:
        """Restore the rows and the set of loaded batches as of ``version`` (see ``history``), as a new version.

        Earlier versions stay as they are, and ids issued since are never issued again.
        """
        then, now = self.last_commit(version), self.last_commit()
        if then.load_id != version:
            raise ValueError(f"the star has no version {version}")
        before = self._batch_status(then).withColumnRenamed("status", "old_status")
        undone = F.lit("undone")
        changed = self._batch_status(now).join(before, "batch_id", "full").where(
            F.coalesce("status", undone) != F.coalesce("old_status", undone)
        ).select("batch_id", F.coalesce("old_status", undone).alias("status"))
        return self._rewrite(self.star(then, origins=True), changed, "rollback")

    def history(self) -> DataFrame:
        """One row per version of the star: what made it, its rows per table, and the last ids issued by then.

        It is read from what every run has stored, whichever process ran it.
        """
        rewrite = F.when(F.col("kind") == "rewrite", F.col("load_id"))
        log = self._read_all("commits").withColumn("since", F.max(rewrite).over(Window.orderBy("load_id")))
        b, so_far = self.base, Window.partitionBy("since").orderBy("load_id")
        for name, table, base in (("n_sources", "dim_datasource", b and b.source), ("n_locations", "dim_location", b and b.location),
                                  ("n_facts", "fact_trips", b and b.fact)):
            written = self._read_all(table).groupBy("load_id").agg(F.count(F.lit(1)).alias("_n"))
            found = F.when(F.col("since").isNull(), F.lit(base.count() if base is not None else 0)).otherwise(0)
            log = log.join(written, "load_id", "left").withColumn(name, found + F.sum(F.coalesce("_n", F.lit(0))).over(so_far)).drop("_n")
        return log.select(
            F.col("load_id").cast("bigint").alias("version"), F.coalesce("action", "kind").alias("kind"), "n_sources",
            "n_locations", "n_facts", "last_source_id", "last_location_id", "last_fact_id",
        )

    def compact(self, rows_per_file: int = 5_000_000) -> int:
        """Store the star's tables anew in files of up to about ``rows_per_file`` rows; no row changes.

        Each load leaves files of its own, which many small loads turn into a burden. Readers start from
        the new version once it is committed; until then, and if the job dies, they read the old files.
        """
        star = self.star(origins=True)

        def merged(rows: DataFrame) -> DataFrame:
            files = -(-rows.count() // rows_per_file)
            return rows.repartitionByRange(max(files, 1), "id")

        return self.rewrite(Star(location=merged(star.location), source=merged(star.source), fact=merged(star.fact)), "compact")

    def undo(self, batch_id: int) -> DataFrame:
        """Take back one loaded batch; return the removed rows as ``table_name, id``.

        Its facts go, and the members that it added and no other fact names. The batch then
        counts as never delivered, and removed ids are not issued again. A batch that is not
        loaded changes nothing.
        """
        commit = self.last_commit()
        of_batch = F.coalesce(F.col("batch_id") == batch_id, F.lit(False))
        latest = self.load_log(commit).where(of_batch & (F.col("status") != "skipped"))
        if latest.agg(F.max_by("status", "load_id")).first()[0] != "loaded":
            return self.spark.createDataFrame([], "table_name string, id bigint")

        star = self.star(commit, origins=True)
        location, source, fact = star.location, star.source, star.fact
        left = fact.where(~of_batch)

        def unused(members: DataFrame, keys: list[str]) -> DataFrame:
            added = members.where(of_batch).select("id")
            named = left.select(F.explode(F.array(*keys)).alias("id")).join(added, "id", "left_semi")
            return added.join(named.distinct(), "id", "left_anti")

        removed = {
            "fact_trips": fact.where(of_batch).select("id"),
            "dim_location": unused(location, ["location_orig_id", "location_dest_id"]),
            "dim_datasource": unused(source, ["datasource_id"]),
        }
        path = self.side_path("removed_rows", commit.load_id + 1)
        rows = None
        for name, ids in removed.items():
            named = ids.select(F.lit(name).alias("table_name"), "id")
            rows = named if rows is None else rows.unionAll(named)
        rows.write.mode("overwrite").parquet(path)
        gone = self.spark.read.schema("table_name string, id bigint").parquet(path)

        def kept(name: str, members: DataFrame) -> DataFrame:
            return members.join(gone.where(F.col("table_name") == name).select("id"), "id", "left_anti")

        log = self.spark.createDataFrame([(batch_id, "undone")], "batch_id bigint, status string")
        self._rewrite(Star(kept("dim_location", location), kept("dim_datasource", source), left), log, "undo")
        return gone

    # ---- calendar ----------------------------------------------------------------------
    def calendar(self, commit: Commit | None = None) -> DataFrame:
        """The calendar as last built with the days appended since; empty if none was built."""
        commit = commit or self.last_commit()
        built = self._read("commits", 0, commit.load_id).where(F.col("kind") == CALENDAR)
        first = built.agg(F.max("load_id")).first()[0]
        return self._read("dim_time", commit.load_id + 1 if first is None else first, commit.load_id).drop("load_id")

    def build_calendar(self) -> DataFrame:
        """Replace the calendar by one over the default span and the dates of all trips; return it."""
        commit = self.last_commit()
        rows = C.build_dim_time(C.calendar_span(self.star(commit).fact))
        return self._write_calendar(rows, CALENDAR, commit)

    def extend_calendar(self) -> DataFrame:
        """Append the days that the calendar lacks to cover all trips without a gap; return it whole."""
        commit = self.last_commit()
        rows = C.missing_rows(self.calendar(commit), self.star(commit).fact)
        return self._write_calendar(rows, "calendar days", commit)

    def _write_calendar(self, rows: DataFrame, kind: str, commit: Commit) -> DataFrame:
        self._write(rows, "dim_time", commit.load_id + 1)
        self._commit(commit.load_id + 1, kind, vars(commit))
        return self.calendar()


def last_ids(star: Star) -> dict:
    """Largest stored id per table (0 when empty or missing), computed in one job."""
    tables = {"last_location_id": star.location, "last_source_id": star.source, "last_fact_id": star.fact}
    found, parts = dict.fromkeys(tables, 0), [t.select(F.lit(k).alias("k"), "id") for k, t in tables.items() if t is not None]
    if parts:
        rows = reduce(DataFrame.unionByName, parts).groupBy("k").agg(F.max("id").alias("m")).collect()
        found |= {r.k: int(r.m or 0) for r in rows}
    return found
