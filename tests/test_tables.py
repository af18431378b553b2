"""Upserts, id-assigning appends, guarded writes, conformance, paging and JDBC."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck, tables_dir
from salesloom.functions.ordinals import assign_ordinals
from salesloom.operators.normalize import rule_violations, snapshot_rejects, snapshot_rows, split_conforming
from salesloom.plans import facts
from salesloom.plans.tables import append_with_ids, sync_into
from salesloom.schemas import COURSES, SNAPSHOTS, TableSpec
from salesloom.sinks.tables import Warehouse, WriteRefused, upsert_rows
from salesloom.sources.pages import page_plan

T0 = dt.datetime(2024, 12, 31, 3, tzinfo=dt.timezone.utc)


def test_upsert_last_row_wins_with_nulls(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    batch = spark.createDataFrame([(1, "b", 3), (2, "c", 4), (3, "b", None), (4, None, 9)],
                                  "seq int, id string, v int")
    got = sorted(map(tuple, upsert_rows(target, batch, "id", ["seq"], ["id", "v"]).collect()))
    assert got == [("a", 1), ("b", None), ("c", 4)]


def test_upsert_is_idempotent(spark):
    folder = tables_dir("sf0.001")
    store = Warehouse.fresh(spark, "t_upsert")
    once = sorted(map(tuple, facts.upsert_courses(spark, folder, store).collect()))
    batch = spark.read.parquet(f"{folder}/course_updates.parquet")
    twice = upsert_rows(store.read("courses"), batch, "id", ["seq"], COURSES.columns)
    assert sorted(map(tuple, twice.collect())) == once


def _snap_rows(spark, n, start_hour=0):
    """Snapshot rows made up for the test."""
    return spark.createDataFrame(
        [(f"c{i}", Decimal("10.00"), i, T0 + dt.timedelta(hours=start_hour + i), T0)
         for i in range(n)],
        "course_id string, price decimal(10,2), sold_num int, captured_at timestamp, "
        "uploaded_at timestamp")


def test_append_with_ids_twice(spark):
    store = Warehouse.fresh(spark, "t_ids")
    batch = _snap_rows(spark, 2)
    first = append_with_ids(store, "fact", batch, ["captured_at"]).collect()
    second = append_with_ids(store, "fact", batch, ["captured_at"]).collect()
    assert sorted(r.id for r in first) == [1, 2]
    assert sorted(r.id for r in second) == [3, 4]
    assert store.read("fact").count() == 4


def test_ordinals_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = assign_ordinals(df, ["k"], "n", start=100, partitions=5).collect()
    pairs = sorted((r.k, r.n) for r in got)
    assert [n for _, n in pairs] == list(range(101, 5101))


@pytest.mark.parametrize("mode,expected", [
    ("if_absent", {"absent": True, "empty": False, "filled": False}),
    ("if_empty", {"absent": True, "empty": True, "filled": False}),
])
def test_guarded_writes(spark, mode, expected):
    store = Warehouse.fresh(spark, "t_guard")
    plain = TableSpec(name="x", schema=SNAPSHOTS.schema)
    store.create_table(plain, "empty")
    store.create_table(plain, "filled")
    rows = _snap_rows(spark, 3).withColumn("id", F.col("sold_num").cast("long")) \
        .select(*SNAPSHOTS.columns)
    store.append("filled", rows.limit(1))
    for target, ok in expected.items():
        before = store.read(target).count() if store.exists(target) else 0
        if ok:
            store.write_guarded(target, rows, mode)
            assert store.read(target).count() == before + 3
        else:
            with pytest.raises(WriteRefused):
                store.write_guarded(target, rows, mode)
            assert (store.read(target).count() if store.exists(target) else 0) == before


def test_overwrite_keeps_old_rows_when_new_rows_fail(spark):
    store = Warehouse.fresh(spark, "t_over")
    store.overwrite("t", spark.createDataFrame([(1,)], "a int"))
    failing = spark.createDataFrame([(0,)], "a int").select(
        F.raise_error(F.lit("made-up failure for the test")).cast("int").alias("a"))
    with pytest.raises(Exception):
        store.overwrite("t", failing)
    assert [r.a for r in store.read("t").collect()] == [1]


def test_conformance_rules(spark):
    rows = spark.createDataFrame(
        [("x" * 51, "cat", None), (None, "c" * 101, "ok"), ("fine", "cat", None)],
        "id string, category string, title string")
    spec = TableSpec(name="t", schema=rows.schema, key=("id",),
                     max_lengths={"id": 50, "category": 100})
    got = [r[0] for r in rows.select(rule_violations(spec)).collect()]
    assert got == [["id_too_long"], ["id_null", "category_too_long"], []]
    good, bad = split_conforming(rows, spec)
    assert good.count() == 1 and bad.count() == 2


def test_page_plan_counts(spark):
    # Made-up probe bodies for the test, including an error body and a zero limit.
    probes = spark.createDataFrame([
        (1, "course", "a", '{"_metadata":{"limit":24,"count":0,"offset":0}}'),
        (2, "course", "a", '{"_metadata":{"limit":24,"count":24,"offset":0}}'),
        (3, "course", "a", '{"_metadata":{"limit":24,"count":25,"offset":0}}'),
        (4, "course", "a", '{"error":"rate limited"}'),
        (5, "course", "a", '{"_metadata":{"limit":0,"count":25}}'),
        (6, "course", "a", "<html>"),
    ], "run_id long, kind string, category string, body string")
    got = sorted((r.run_id, r.page) for r in page_plan(probes).collect())
    assert got == [(2, 1), (3, 1), (3, 2)]
    shifted = sorted((r.run_id, r.page) for r in page_plan(probes, first_page=0).collect())
    assert shifted == [(2, 0), (3, 0), (3, 1)]


def test_sync_stops_at_first_failure(spark):
    folder = tables_dir("sf0.001")
    store = Warehouse.fresh(spark, "t_sync")
    sources = {"courses": spark.read.parquet(f"{folder}/courses.parquet"),
               "articles": spark.read.parquet(f"{folder}/courses.parquet"),
               "course_snapshots": spark.read.parquet(f"{folder}/course_snapshots.parquet")}
    with pytest.raises(Exception):
        sync_into(store, sources)
    assert store.exists("courses") and not store.exists("course_snapshots")


def test_strict_ingest_refuses_before_writing(spark):
    from salesloom.plans import ingest
    # A made-up landed page for the test whose only item has an over-long id.
    body = ('{"data":{"courseData":{"products":[{"_id":"' + "x" * 60 +
            '","title":"t","price":10,"numSoldTickets":1}]}}}')
    pages = spark.createDataFrame(
        [(1, 1, "course", "art", 1, 200, body, T0, T0, T0)],
        "page_id long, run_id long, kind string, category string, page int, status_code int, "
        "body string, captured_at timestamp, fetched_at timestamp, landed_at timestamp")
    store = Warehouse.fresh(spark, "t_strict")
    with pytest.raises(ingest.RejectedItems):
        ingest.ingest_courses(store, pages, "https://example.test", T0, strict=True)
    assert not store.exists("courses") and not store.exists("course_snapshots")
    result = ingest.ingest_courses(store, pages, "https://example.test", T0)
    assert result.quarantined_items == 1 and result.dimension_rows == 0


def test_ingest_rerun_changes_nothing(spark):
    from salesloom.plans import ingest
    folder = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    store = Warehouse.fresh(spark, "t_rerun")
    store.overwrite("courses", spark.read.parquet(f"{folder}/courses.parquet"))
    first = ingest.ingest_courses(store, pages, "https://example.test", T0, 1000)
    dim = sorted(map(tuple, store.read("courses").collect()))
    fact = sorted(map(tuple, store.read("course_snapshots").collect()))
    second = ingest.ingest_courses(store, pages, "https://example.test", T0, 1000)
    assert sorted(map(tuple, store.read("courses").collect())) == dim
    assert sorted(map(tuple, store.read("course_snapshots").collect())) == fact
    assert first.snapshots_appended == second.snapshots_appended > 0
    assert min(r.id for r in store.read("course_snapshots").select("id").collect()) == 1001


def test_runs_under_one_stamp_keep_each_others_rows(spark):
    from salesloom.plans import ingest
    pages = spark.read.parquet(f"{tables_dir('sf0.001')}/api_pages.parquet")
    halves = [pages.filter(pages.page_id % 2 == rest) for rest in (0, 1)]
    store = Warehouse.fresh(spark, "t_runs")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        appended = [ingest.ingest_courses(store, half, "https://example.test", T0).snapshots_appended
                    for half in halves]
        assert store.read("course_snapshots").count() == sum(appended)
        rejected = store.read("rejected_course_pages").count()
        ingest.ingest_courses(store, halves[1], "https://example.test", T0)
        assert store.read("course_snapshots").count() == sum(appended)
        assert store.read("rejected_course_pages").count() == rejected
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def test_backfill_twice_adds_nothing(spark):
    from salesloom.plans.history import backfill_history
    folder = tables_dir("sf0.001")
    store = Warehouse.fresh(spark, "t_backfill")
    assert backfill_history(spark, folder, store=store).count() > 0
    stored = store.read("course_snapshots").count()
    assert backfill_history(spark, folder, store=store).isEmpty()
    assert store.read("course_snapshots").count() == stored


def test_series_requests_without_records_and_failures(spark):
    from salesloom.sources import series
    # Made-up responses: one without records, one that failed, one that is no JSON.
    rows = spark.createDataFrame(
        [(1, "A", 200, '{"msg":"success","data":[]}'), (2, "A", 402, '{"msg":"limit reached"}'), (3, "B", 200, "<html>")],
        "request_id long, data_id string, status_code int, body string").selectExpr(
        "*", "DATE'2024-01-01' AS start_date", "DATE'2024-01-02' AS end_date")
    assert [(r.data_id, r.requests, r.records) for r in series.series_coverage(rows).collect()] == [("A", 1, 0)]
    failures = series.keyed_range_scan(rows)[1].orderBy("request_id").collect()
    assert [(r.request_id, r.msg) for r in failures] == [(2, "limit reached"), (3, None)]


def test_conforming_rows_are_split_and_strict_mode_writes_nothing(spark):
    import pytest

    from salesloom.operators.normalize import NonConformingRows
    from salesloom.plans.facts import conform_courses
    store = Warehouse.fresh(spark, "conform")
    with pytest.raises(NonConformingRows):
        conform_courses(spark, tables_dir("odd"), store, strict=True)
    assert not store.exists("conforming_courses")
    checked = conform_courses(spark, tables_dir("odd"), store)
    broken = checked.filter("size(failed) > 0").count()
    assert broken == store.read("rejected_courses").count() > 0
    assert store.read("conforming_courses").count() == checked.count() - broken


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_omitted_columns_get_their_defaults(spark, scale):
    store = Warehouse.fresh(spark, "t_partial")
    for _ in range(2):  # a repeated load changes nothing but the stamp
        loaded = facts.load_partial_courses(spark, tables_dir(scale), store)
        assert_same_bag(loaded.drop("uploaded_at"), duck(tables_dir(scale)), facts.LOAD_PARTIAL_COURSES_SQL)
    rejected = store.read("rejected_partial_courses")
    assert rejected.count() == rejected.select("seq").distinct().count() > 0


def test_a_second_run_keeps_what_the_store_holds(spark):
    store = Warehouse.fresh(spark, "t_again")
    first = facts.upsert_courses(spark, tables_dir("odd"), store).count()
    rejected = store.read("rejected_course_updates").count()
    store.append("courses", store.read("courses").limit(1).withColumn("id", F.lit("made up for the test")))
    assert facts.upsert_courses(spark, tables_dir("odd"), store).count() == first + 1
    assert store.read("rejected_course_updates").count() == rejected > 0


def test_items_with_long_ids_give_no_snapshot(spark):
    ids = ["a" * 50, "b" * 51, None]  # made-up ids
    items = spark.createDataFrame([(T0, "art", 1, 1, i, (x, 3.0, 2.0)) for i, x in enumerate(ids)],
                                  "captured_at timestamp, category string, run_id long, page int, position int, "
                                  "item struct<_id: string, price: double, numSoldTickets: double>")
    assert [r.course_id for r in snapshot_rows(items, T0).collect()] == ids[:1]
    assert [r.failed for r in snapshot_rejects(items).orderBy("position").collect()] == ["course_id_too_long", "course_id_null"]
