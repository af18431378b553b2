"""Fetching through an injected transport, loose-record and CSV scans, SQL, key checks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck, tables_dir
from salesloom.operators.catalog import foreign_key_orphans
from salesloom.plans import crawl
from salesloom.plans.crawl import land_responses
from salesloom.plans.ingest import landed_items
from salesloom.sinks.tables import Warehouse
from salesloom.sources.fetch import fetch, paged_scan
from salesloom.sources.files import records_scan
from salesloom.sources.pages import page_plan



def canned_catalogue():
    """A made-up catalogue for the test: pages of two items, page 2 fails, page 3 errors.

    Built inside a function so that the transport travels to the workers by value.
    """

    def transport(request):
        if request["page"] == 3:
            raise ConnectionError("made-up network failure for the test")
        if request["page"] == 2:
            return 500, "<html>error</html>"
        items = [{"_id": f"{request['category']}-{request['page']}-{i}", "price": 100 + i,
                  "numSoldTickets": 3.0} for i in range(2)]
        return 200, json.dumps({"_metadata": {"limit": 2, "count": 6},
                                "data": {"courseData": {"products": items}}})

    return transport


def test_runs_without_an_answer_land_nothing(spark):
    # Made-up probe bodies for the test.
    probes = spark.createDataFrame(
        [(1, "course", "art", '{"_metadata":{"limit":2,"count":6}}'),
         (2, "course", "music", '{"_metadata":{"limit":2,"count":1}}')],
        "run_id long, kind string, category string, body string")
    store = Warehouse.fresh(spark, "t_crawl")
    responses = paged_scan(page_plan(probes), canned_catalogue(), 3)
    for _ in range(2):  # a load that is landed again replaces itself
        landed = land_responses(store, responses, "first")
        assert [(r.run_id, r.page, r.status_code) for r in landed.collect()] == [(2, 1, 200)]
    assert [tuple(r)[:5] for r in store.read("broken_runs").collect()] == [(1, "course", "art", 1, "ConnectionError")]
    assert sorted(r["item"]["_id"] for r in landed_items(landed, "course").collect()) == ["music-1-0", "music-1-1"]
    whole = paged_scan(page_plan(probes).where("page < 3"), canned_catalogue(), 1)
    assert {r.page_id for r in land_responses(store, whole, "second").collect()}.isdisjoint({r.page_id for r in landed.collect()})
    assert store.read("api_pages").count() == 4 and store.read("rejected_pages").count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_landed_responses_equal_sql(spark, scale):
    landed = crawl.paged_scan(spark, tables_dir(scale))
    assert landed.select("page_id").distinct().count() == landed.count() > 0
    assert landed.where("captured_at > fetched_at OR fetched_at > landed_at").isEmpty()
    assert landed.groupBy("run_id").agg(F.countDistinct("captured_at").alias("n")).where("n > 1").isEmpty()
    assert_same_bag(landed.select("run_id", "kind", "category", "page", "status_code", "body"),
                    duck(tables_dir(scale)), crawl.LANDED_RESPONSES_SQL)


def test_fetch_keeps_request_columns(spark):
    requests = spark.createDataFrame([("p", "0001", dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                                     "dataset string, data_id string, start_date date, "
                                     "end_date date")
    out = fetch(requests, lambda r: (200, json.dumps({"msg": "success", "id": r["data_id"]})), 2)
    row = out.collect()[0]
    assert row.data_id == "0001" and row.status_code == 200 and "0001" in row.body


def test_records_scan_infers_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "r.json"), "w", encoding="utf-8") as fh:
        fh.write('{"a": 1, "b": "x"}\n{"a": 2}\n{"c": true}\n')
    df = records_scan(spark, folder)
    assert sorted(df.columns) == ["a", "b", "c"]
    assert df.count() == 3


def test_namespace_query_and_drop(spark):
    store = Warehouse.fresh(spark, "t_sql")
    store.overwrite("t", spark.createDataFrame([(1,), (2,)], "a int"))
    current = spark.catalog.currentDatabase()
    got = store.query("SELECT sum(a) AS s FROM t WHERE a > :lo", {"lo": 0}).first().s
    assert got == 3 and spark.catalog.currentDatabase() == current
    store.drop("t")
    store.drop("t")
    assert not store.exists("t")


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, parent int")
    parent = spark.createDataFrame([(10,), (None,)], "pk int")
    assert [r.id for r in foreign_key_orphans(child, "parent", parent, "pk").collect()] == [3]


def test_fetch_hands_responses_on_before_all_requests_are_sent(spark):
    bodies = spark.range(0, 40, 1, 1).select("id", F.lit(200).alias("recorded_status"),
                                             F.repeat(F.lit("x"), 1_000_000).alias("recorded_body"))
    sizes = bodies.mapInPandas(lambda batches: (b[["id"]].assign(id=len(b)).head(1) for b in batches), "id long")
    assert max(r.id for r in sizes.collect()) < 20
    many = spark.range(0, 250, 1, 1).select("id", F.lit(200).alias("recorded_status"), F.lit("x").alias("recorded_body"))
    answers = fetch(many, lambda r: (200, r["recorded_body"]), 1)
    assert answers.where("status_code = 200 and body = 'x'").select("id").distinct().count() == 250
