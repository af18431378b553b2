"""Streaming jobs equal their batch results across restarts, late rows and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from helpers import tables_dir
from helpers import normalized
from salesloom.functions.ordinals import assign_ordinals
from salesloom.operators import snapshots as snap
from salesloom.plans.catalog import capture_sales_snapshots, ingest_course_pages
from salesloom.plans.common import DEFAULT_AS_OF
from salesloom.schemas import COURSES
from salesloom.sinks.tables import current_max_id
from salesloom.streaming.daily_refresh import DailyRefresh, read_daily, run_daily_refresh
from salesloom.streaming.ingest import run_page_ingest


def _land(df, order, path, parts, first=0, last=None):
    numbered = assign_ordinals(df, order, "_k")
    total = numbered.count()
    size = -(-total // parts)
    for b in range(first, last if last is not None else parts):
        numbered.filter((F.col("_k") > b * size) & (F.col("_k") <= (b + 1) * size)) \
            .drop("_k").coalesce(1).write.mode("append").parquet(path)


def test_daily_refresh_stream_equals_batch_after_restart(spark):
    fact = spark.read.parquet(f"{tables_dir('sf0.001')}/course_snapshots.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    _land(fact, ["uploaded_at", "id"], landing, 4, 0, 2)
    run_daily_refresh(spark, landing, work)
    _land(fact, ["uploaded_at", "id"], landing, 4, 2, 4)
    got = run_daily_refresh(spark, landing, work)
    assert normalized(got.collect()) == normalized(snap.daily_sales(fact).collect())


def test_daily_refresh_replayed_batch_changes_nothing(spark):
    fact = spark.read.parquet(f"{tables_dir('sf0.001')}/course_snapshots.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = DailyRefresh(spark, os.path.join(root, "fact"), os.path.join(root, "daily"))
    early = fact.filter(F.col("id") % 2 == 0)
    late = fact.filter(F.col("id") % 2 == 1)
    handler(early, 0)
    handler(late, 1)
    handler(late, 1)
    got = read_daily(spark, os.path.join(root, "daily"))
    assert normalized(got.collect()) == normalized(snap.daily_sales(fact).collect())


def test_page_ingest_stream_equals_batch(spark):
    folder = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    _land(pages, ["landed_at", "page_id"], landing, 4)
    seeds = {"course": spark.read.parquet(f"{folder}/courses.parquet"),
             "article": spark.read.parquet(f"{folder}/articles.parquet")}
    fact = spark.read.parquet(f"{folder}/course_snapshots.parquet")
    handler = run_page_ingest(spark, landing, pages.schema, os.path.join(root, "work"), seeds,
                              "https://example.test", DEFAULT_AS_OF,
                              current_max_id(fact))
    streamed = handler.dimension("course", COURSES)
    batch = ingest_course_pages(spark, folder, "https://example.test")
    assert normalized(streamed.collect()) == normalized(batch.collect())
    snaps = handler.snapshots()
    assert snaps.select("id").distinct().count() == snaps.count()
    captured = capture_sales_snapshots(spark, folder)
    no_ids = ["course_id", "price", "sold_num", "captured_at", "uploaded_at"]
    assert normalized(snaps.select(*no_ids).collect()) == \
        normalized(captured.select(*no_ids).collect())
    assert snaps.agg(F.min("id")).first()[0] > current_max_id(fact)


def test_page_ingest_replayed_batch_changes_nothing(spark):
    from salesloom.streaming.ingest import PageIngest
    folder = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    seeds = {"course": spark.read.parquet(f"{folder}/courses.parquet"),
             "article": spark.read.parquet(f"{folder}/articles.parquet")}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = PageIngest(spark, root, seeds, "https://example.test", DEFAULT_AS_OF, 1000)
    early = pages.filter(F.col("page_id") % 2 == 0)
    late = pages.filter(F.col("page_id") % 2 == 1)
    handler(early, 0)
    handler(late, 1)
    dim = normalized(handler.dimension("course", COURSES).collect())
    snaps = normalized(handler.snapshots().collect())
    handler(late, 1)
    assert normalized(handler.dimension("course", COURSES).collect()) == dim
    assert normalized(handler.snapshots().collect()) == snaps


def test_page_ingest_takes_kinds_in_any_order_and_stores_rejects(spark):
    from salesloom.schemas import ARTICLES
    from salesloom.streaming.ingest import PageIngest
    folder = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet")
    seeds = {"course": spark.read.parquet(f"{folder}/courses.parquet"),
             "article": spark.read.parquet(f"{folder}/articles.parquet")}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = PageIngest(spark, root, seeds, "https://courses-sample.test", DEFAULT_AS_OF, 1000)
    good = F.col("status_code") == 200
    handler(pages.filter(~good), 0)
    assert handler.snapshots().count() == 0
    assert handler.dimension("course", COURSES).count() == seeds["course"].count()
    handler(pages.filter(good & (F.col("kind") == "article")), 1)
    handler(pages.filter(good & (F.col("kind") == "course")), 2)
    handler(pages.filter(good), 3)
    assert normalized(handler.dimension("course", COURSES).collect()) == \
        normalized(ingest_course_pages(spark, folder).collect())
    assert handler.dimension("article", ARTICLES).count() >= seeds["article"].count()
    assert handler.snapshots().count() == capture_sales_snapshots(spark, folder).count()
    assert handler.rejected_pages().count() == pages.filter(~good).count()
