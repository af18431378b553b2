"""Upkeep of stored tables: merging small files, closing gaps in crawls, typing undeclared sheets, forecasts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck, normalized, tables_dir
from salesloom.functions.columns import utc_date
from salesloom.operators.sales_reports import forecast_sales
from salesloom.plans import crawl, sheets
from salesloom.session import read_table, work_path
from salesloom.sinks.tables import Warehouse
from salesloom.sources.files import csv_scan
from salesloom.sources.pages import once_per_page


def files_by_day(store: Warehouse) -> dict:
    rows = store.read("fact").groupBy("day").agg(F.collect_set("_metadata.file_path").alias("files")).collect()
    return {row["day"]: set(row["files"]) for row in rows}


def test_compaction_keeps_rows_and_leaves_single_files_alone(spark):
    store = Warehouse.fresh(spark, "compact")
    rows = spark.range(40).select("id", F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 4).cast("int")).alias("day"))
    store.append("fact", rows.where("id < 20"), ("day",))
    store.append("fact", rows.where("id >= 20 and id % 4 <> 3"), ("day",))
    before = files_by_day(store)
    assert store.compact("fact", "day") == 3
    after = files_by_day(store)
    assert all(len(files) == 1 for files in after.values())
    single = dt.date(2024, 1, 4)
    assert after[single] == before[single]
    assert store.compact("fact", "day") == 0 and files_by_day(store) == after
    assert sorted(r["id"] for r in store.read("fact").collect()) == [i for i in range(40) if i < 20 or i % 4 != 3]


def test_compaction_that_stops_midway_can_be_run_again(spark, monkeypatch):
    store = Warehouse.fresh(spark, "compact")
    rows = spark.range(30).select("id", F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("day"))
    for part in range(3):
        store.append("fact", rows.where(F.floor(F.col("id") / 10) == part), ("day",))
    run, moved = type(spark).sql, []

    def stopping(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            if moved:
                raise RuntimeError("stopped")
            moved.append(text)
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        store.compact("fact", "day")
    monkeypatch.undo()
    spark.catalog.refreshTable(store.qualified("fact"))
    assert sorted(r["id"] for r in store.read("fact").collect()) == list(range(30))
    assert store.compact("fact", "day") == 2
    assert sorted(r["id"] for r in store.read("fact").collect()) == list(range(30))


def test_repair_adds_good_answers_once(spark):
    folder, store = tables_dir("sf0.01"), Warehouse.fresh(spark, "repair")
    added = crawl.repair_crawl_runs(spark, folder, store)
    assert assert_same_bag(added.select("run_id", "kind", "category", "page", "status_code", "body"),
                           duck(folder), crawl.REPAIRED_PAGES_SQL) > 0
    known = read_table(spark, folder, "api_pages")
    assert added.join(known, "page_id").isEmpty() and added.select("page_id").distinct().count() == added.count()
    assert added.where("fetched_at < captured_at or landed_at < fetched_at").isEmpty()
    assert added.select("captured_at").distinct().count() == 1
    assert crawl.repair_crawl_runs(spark, folder, store).isEmpty()


def test_page_bodies_are_not_shuffled(spark):
    pages = read_table(spark, tables_dir("sf0.01"), "api_pages")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # far under the size of the pages
    try:
        once = once_per_page(pages)
        rows = once.collect()
        plan = once._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert len(rows) == pages.select("run_id", "page").distinct().count()


def test_types_of_undeclared_columns_come_from_all_values(spark):
    path = work_path(spark, "sheet")
    # Made-up values: numbers, one word among numbers, a line break, quotes and outer spaces.
    rows = [("1", "1", "2.5", "7", " a,b ", None), ("-20", "2.0", "x", "99999999999999999999", 'say "hi"\nnow', None), (None, "3", "4", "8", "é", None)]
    spark.createDataFrame(rows, "n string, d string, s string, big string, t string, none string") \
        .write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    found = csv_scan(spark, path)
    assert [t for _, t in found.dtypes][:5] == ["bigint", "double", "string", "double", "string"]
    assert sorted(r["t"] for r in found.collect()) == sorted(r[4] for r in rows)
    assert {r["n"] for r in found.collect()} == {1, -20, None}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_last_count_and_ignores_later_snapshots(spark, scale):
    fact, today = read_table(spark, tables_dir(scale), "course_snapshots"), dt.date(2024, 12, 24)
    forecast = forecast_sales(fact, today, 7, 56).toPandas().set_index("course_id")
    earlier = forecast_sales(fact.where(utc_date("captured_at") <= F.lit(today)), today, 7, 56).toPandas().set_index("course_id")
    assert forecast.sort_index().equals(earlier.sort_index())
    assert (forecast.predicted_sold_num >= forecast.last_sold_num).all()
    actual = (fact.where((utc_date("captured_at") == F.lit(dt.date(2024, 12, 31))) & F.col("sold_num").isNotNull())
              .groupBy("course_id").agg(F.max("sold_num").alias("actual")).toPandas().set_index("course_id"))
    both = forecast.join(actual, how="inner")
    assert (both.predicted_sold_num - both.actual).abs().sum() <= (both.last_sold_num - both.actual).abs().sum() / 4


def test_row_deep_in_the_roster(spark):
    folder = tables_dir("odd")
    whole = duck(folder).sql(sheets.ROW_AT_SQL.replace("LIMIT 1", "")).fetchall()
    for place in (len(whole) // 2, len(whole) - 1):
        assert normalized(sheets.row_at(spark, folder, place).collect()) == normalized(whole[place:place + 1])
    assert sheets.row_at(spark, folder, len(whole)).isEmpty()
