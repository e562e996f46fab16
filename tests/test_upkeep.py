"""Calendar, repair and undone loads of a writable star."""

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tripstar.jobs.common import deliveries, lines, warehouse_over
from tripstar.plans.integrity import cascade_delete, star_integrity
from tripstar.plans.repair import repair_star
from tripstar.session import new_scratch_dir
from tripstar.sources.warehouse import Warehouse

LINE = (
    "batch_id bigint, line_no bigint, region string, origin_coord string, destination_coord string, datetime string,"
    " datasource string"
)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_calendar_is_replaced_on_rebuild_and_only_missing_days_are_added(spark):
    folder = data_dir("sf0.001")
    wh = warehouse_over(spark, folder, "calendar-test")
    assert wh.calendar().isEmpty()
    first = _rows(wh.build_calendar())
    assert _rows(wh.build_calendar()) == first
    wh.load(lines(spark, folder), deliveries(spark, folder))
    extended = _rows(wh.extend_calendar())
    assert set(first) <= set(extended)
    assert [r[0] for r in sorted(extended)] == list(range(1, len(extended) + 1))
    dates = {r[1] for r in extended}
    assert len(dates) == len(extended) == (max(dates) - min(dates)).days + 1
    assert {r[0] for r in wh.star().fact.select(F.to_date("datetime")).distinct().collect()} - {None} <= dates
    assert _rows(wh.extend_calendar()) == extended


def test_repaired_star_is_sound_and_stays_as_it_is(spark):
    wh = warehouse_over(spark, data_dir("sf0.001"), "repair-test")
    repair_star(wh)
    counts = {tuple(r)[:2]: r.violations for r in star_integrity(wh.star()).collect()}
    assert not any(n for (rule, _), n in counts.items() if rule != "max_length")
    before = _rows(wh.star().fact)
    assert repair_star(wh).where("quarantined").isEmpty()
    assert _rows(wh.star().fact) == before


def test_undone_batch_leaves_no_trace_and_can_be_loaded_again(spark):
    folder = data_dir("sf0.001")
    wh = warehouse_over(spark, folder, "undo-test")
    load = wh.load(lines(spark, folder), deliveries(spark, folder))
    batch = load.reports.where("status = 'loaded' and facts_added > 0").orderBy(F.desc("received_at")).first()
    before, last = wh.star(), wh.last_commit()
    removed = wh.undo(batch.batch_id)
    gone = {t: {r.id for r in removed.where(F.col("table_name") == t).collect()} for t in
            ("fact_trips", "dim_location", "dim_datasource")}
    assert len(gone["fact_trips"]) == batch.facts_added
    after = wh.star()
    for table, old, new in (("fact_trips", before.fact, after.fact), ("dim_location", before.location, after.location),
                            ("dim_datasource", before.source, after.source)):
        assert _rows(new) == [r for r in _rows(old) if r[0] not in gone[table]]
    named = {r[0] for r in after.fact.select(F.explode(F.array("location_orig_id", "location_dest_id"))).collect()}
    assert not gone["dim_location"] & named
    assert wh.undo(batch.batch_id).isEmpty()
    assert wh.last_commit().last_fact_id == last.last_fact_id
    again = wh.load(lines(spark, folder, [batch.batch_id]), deliveries(spark, folder).where(F.col("batch_id") == batch.batch_id))
    assert again.facts.count() == batch.facts_added
    assert again.facts.agg(F.min("id")).first()[0] > last.last_fact_id


def test_rewrites_keep_the_batch_and_line_of_every_row(spark):
    folder = data_dir("sf0.001")
    wh = warehouse_over(spark, folder, "origins-test")
    load = wh.load(lines(spark, folder), deliveries(spark, folder))
    batch = load.reports.where("status = 'loaded' and facts_added > 0").orderBy("received_at").first()
    arrival = deliveries(spark, folder).where(F.col("batch_id") == batch.batch_id)
    newest = load.locations.where(F.col("batch_id") != batch.batch_id).select("id").limit(1)
    wh.rewrite(cascade_delete(wh.star(origins=True), newest))
    repair_star(wh)
    before = wh.star(origins=True)
    wh.compact()
    after = wh.star(origins=True)
    for table in ("location", "source", "fact"):
        assert _rows(getattr(after, table)) == _rows(getattr(before, table))
    own = after.fact.where(F.col("batch_id") == batch.batch_id)
    n, total = own.count(), after.fact.count()
    assert n == own.select("line_no").distinct().count() > 0
    assert wh.undo(batch.batch_id).where("table_name = 'fact_trips'").count() == n
    assert wh.star().fact.count() == total - n
    again = wh.load(lines(spark, folder, [batch.batch_id]), arrival)
    assert again.facts.count() == batch.facts_added and wh.star().fact.count() == total - n + batch.facts_added


def test_small_loads_are_merged_into_few_files(spark):
    # Made-up trips, one per load.
    wh = Warehouse(spark, new_scratch_dir(spark, "compact-test")).create()
    for n in range(1, 5):
        line = spark.createDataFrame([(n, 1, "Alpha", f"POINT ({n} 1)", "POINT (0 0)", None, "src")], LINE)
        wh.load(line, spark.createDataFrame([(n, 1, n)], "batch_id bigint, attempt int, t bigint").selectExpr("*", "timestamp_seconds(t) received_at"))
    assert len(wh.star().fact.inputFiles()) >= 4
    before = _rows(wh.star(origins=True).fact)
    wh.compact()
    star = wh.star(origins=True)
    assert [len(t.inputFiles()) for t in (star.location, star.source, star.fact)] == [1, 1, 1]
    assert _rows(star.fact) == before and [r[5] for r in sorted(before)] == [1, 2, 3, 4]
    # What a compaction left behind that died before its commit is not read.
    star.fact.limit(1).write.parquet(f"{wh.root}/fact_trips/load_id={wh.last_commit().load_id + 1}")
    assert wh.star().fact.count() == 4


def test_a_rolled_back_star_has_its_old_rows_and_batches(spark):
    # Made-up trips, one per load.
    root = new_scratch_dir(spark, "versions-test")

    def load(n, x):
        line = spark.createDataFrame([(n, 1, "Alpha", f"POINT ({x} 1)", "POINT (0 0)", None, f"s{x}")], LINE)
        day = spark.createDataFrame([(n, 1, n)], "batch_id bigint, attempt int, t bigint").selectExpr("*", "timestamp_seconds(t) received_at")
        return Warehouse(spark, root).load(line, day)

    Warehouse(spark, root).create()
    load(1, 1), load(2, 2)
    old = {t: _rows(getattr(Warehouse(spark, root).star(origins=True), t)) for t in ("location", "source", "fact")}
    Warehouse(spark, root).undo(1)
    load(3, 3)
    wh = Warehouse(spark, root)
    wh.roll_back(2)
    assert {t: _rows(getattr(wh.star(origins=True), t)) for t in old} == old
    assert {r.batch_id for r in wh.processed_batches().collect()} == {1, 2}
    assert load(1, 1).facts.isEmpty()  # loaded again by the rollback
    assert [r.id for r in load(3, 3).facts.collect()] == [4]  # id 3 was issued before
    assert [tuple(r) for r in wh.history().orderBy("version").select("kind", "n_sources", "n_locations", "n_facts", "last_fact_id").collect()] == [
        ("stored", 0, 0, 0, 0), ("load", 1, 2, 1, 1), ("load", 2, 3, 2, 2), ("undo", 1, 2, 1, 2), ("load", 2, 3, 2, 3),
        ("rollback", 2, 3, 2, 3), ("load", 2, 3, 2, 3), ("load", 3, 4, 3, 4),
    ]
