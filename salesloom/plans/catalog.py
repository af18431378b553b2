"""Catalogue jobs over landed pages: plan, split, unnest, normalise, ingest, export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators import normalize as norm
from salesloom.operators import snapshots as snap
from salesloom.plans import ingest
from salesloom.plans.common import BASE_URL, DEFAULT_AS_OF, tables
from salesloom.sinks.tables import Warehouse, current_max_id
from salesloom.sources import pages as src

log = logging.getLogger(__name__)

# Pages to fetch per crawl run, in SQL over crawl_probes.
PAGE_PLAN_SQL = """
WITH p AS (
  SELECT run_id, kind, category,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.limit') AS DOUBLE) END AS lim,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.count') AS DOUBLE) END AS cnt
  FROM crawl_probes)
SELECT run_id, kind, category,
       CAST(unnest(generate_series(1, CAST(ceil(cnt / lim) AS BIGINT))) AS INTEGER) AS page
FROM p WHERE lim > 0 AND cnt > 0
"""

# Completeness of each crawl run, in SQL over crawl_probes and api_pages.
AUDIT_CRAWL_RUNS_SQL = f"""
WITH plan AS (SELECT DISTINCT run_id, page FROM ({PAGE_PLAN_SQL})),
landed AS (
  SELECT run_id, page, arg_min(items, page_id) FILTER (WHERE status_code = 200) AS items
  FROM (SELECT *, CASE WHEN json_valid(body) THEN coalesce(json_array_length(
                    body, '$.data.' || kind || 'Data.products'), 0) ELSE 0 END AS items FROM api_pages)
  GROUP BY 1, 2),
c AS (
  SELECT plan.run_id, count(*) AS planned, count(items) AS good,
         count(landed.run_id) - count(items) AS failed, count(*) - count(landed.run_id) AS missing,
         CAST(coalesce(sum(items), 0) AS BIGINT) AS found
  FROM plan LEFT JOIN landed ON landed.run_id = plan.run_id AND landed.page = plan.page GROUP BY 1),
p AS (
  SELECT run_id, kind, category, CASE WHEN json_valid(body) THEN TRY_CAST(
           json_extract(body, '$._metadata.count') AS BIGINT) END AS listed FROM crawl_probes)
SELECT p.run_id, kind, category, coalesce(planned, 0) AS planned_pages, coalesce(good, 0) AS good_pages,
       coalesce(failed, 0) AS failed_pages, coalesce(missing, 0) AS missing_pages, listed AS listed_items,
       coalesce(found, 0) AS found_items,
       coalesce(coalesce(failed + missing, 0) = 0 AND coalesce(found, 0) >= listed, false) AS complete
FROM p LEFT JOIN c ON c.run_id = p.run_id
"""

# Status split of landed pages, in SQL over api_pages.
PAGE_STATUS_SPLIT_SQL = """
SELECT page_id, run_id, kind, category, page, status_code, status_code = 200 AS accepted
FROM api_pages
"""

# Items of every good page with position and id, in SQL over api_pages.
EXPLODE_ENVELOPE_SQL = """
WITH p AS (
  SELECT page_id, run_id, kind, category, page,
         CASE WHEN json_valid(body) THEN
           CASE kind WHEN 'course' THEN json_extract(body, '$.data.courseData.products')
                     WHEN 'article' THEN json_extract(body, '$.data.articleData.products') END
         END AS arr
  FROM api_pages WHERE status_code = 200),
e AS (
  SELECT page_id, run_id, kind, category, page, arr,
         unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position
  FROM p WHERE json_type(arr) = 'ARRAY')
SELECT page_id, run_id, kind, category, page, CAST(position AS INTEGER) AS position,
       json_extract_string(arr, '$[' || position || ']._id') AS item_id
FROM e
"""


def page_plan(spark: SparkSession, tables_dir: str, first_page: int = 1) -> DataFrame:
    """Expand each crawl run's probe into the list of pages to fetch."""
    load = tables(spark, tables_dir)
    return src.page_plan(load("crawl_probes"), first_page)


def audit_crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages planned, fetched, failed and missing, and items found, for every crawl run."""
    load = tables(spark, tables_dir)
    return src.audit_runs(load("crawl_probes"), load("api_pages"))


def page_status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page with ``accepted`` = status 200."""
    load = tables(spark, tables_dir)
    return src.status_split(load("api_pages"))


def explode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product of every good page, with position and item id."""
    load = tables(spark, tables_dir)
    return src.explode_envelope(load("api_pages"))


def _items(load, kind: str, fields: list[str] | None = None) -> DataFrame:
    return src.explode_items(src.good_pages(load("api_pages"), kind), kind, fields)


def normalize_courses(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every course item on good pages as the 19 typed course columns."""
    load = tables(spark, tables_dir)
    return norm.course_rows(_items(load, "course"), base_url, as_of)


def normalize_articles(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every article item on good pages as the 19 typed article columns."""
    load = tables(spark, tables_dir)
    return norm.article_rows(_items(load, "article"), base_url, as_of)


def raw_extract(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """Course items in their raw CSV form: values as sent, times as text."""
    load = tables(spark, tables_dir)
    return norm.raw_course_rows(_items(load, "course"), base_url)


def raw_article_extract(spark: SparkSession, tables_dir: str,
                        base_url: str = BASE_URL) -> DataFrame:
    """Raw form of article items: all fields as sent, times as text, tags nested."""
    load = tables(spark, tables_dir)
    return norm.raw_article_rows(_items(load, "article"), base_url)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct catalogue time text with its parsed UTC timestamp."""
    from salesloom.functions.columns import parse_iso_timestamp
    load = tables(spark, tables_dir)
    courses = _items(load, "course", ["incubateTime", "publishTime"]).select(
        F.explode(F.array(F.col("item.incubateTime"), F.col("item.publishTime"))).alias("raw"))
    articles = _items(load, "article", ["createdAt", "updatedAt", "publishedAt"]).select(
        F.explode(F.array(F.col("item.createdAt"), F.col("item.updatedAt"),
                          F.col("item.publishedAt"))).alias("raw"))
    texts = courses.union(articles).filter(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", parse_iso_timestamp("raw").alias("parsed"))


def flatten_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article item's tag names joined with commas, 'more' markers removed."""
    from salesloom.functions.columns import flatten_tag_names
    load = tables(spark, tables_dir)
    return _items(load, "article", ["productTags"]).select(
        "page_id", "position", flatten_tag_names(F.col("item.productTags")).alias("tags"))


def capture_sales_snapshots(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF,
                            store: Warehouse | None = None) -> DataFrame:
    """Append one snapshot per course item on good pages, ids after the fact's maximum.

    Items whose id is missing or too long are stored in ``rejected_snapshot_items``.
    """
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "capture")
    pages = load("api_pages")
    run = ingest.load_id(as_of, pages)
    items = ingest.landed_items(pages, "course")
    rejected = store.replace_load("rejected_snapshot_items", norm.snapshot_rejects(items), run)
    log.info("%d course items without a usable id", rejected)
    base = current_max_id(load("course_snapshots"))
    ingest.append_snapshots(store, norm.snapshot_rows(items, as_of), run, base)
    return (store.read("course_snapshots")
            .filter(F.col("load_id") == run)
            .select(*ingest.FACT_COLUMNS))


def ingest_course_pages(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                        as_of: dt.datetime = DEFAULT_AS_OF,
                        store: Warehouse | None = None) -> DataFrame:
    """Upsert course pages into the course dimension and append their snapshots."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "ingest")
    ingest.seed_table(store, "courses", load("courses"))
    result = ingest.ingest_courses(store, load("api_pages"), base_url, as_of,
                                   current_max_id(load("course_snapshots")))
    log.info("course ingest: %s", result)
    return store.read("courses")


def ingest_article_pages(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                         as_of: dt.datetime = DEFAULT_AS_OF,
                         store: Warehouse | None = None) -> DataFrame:
    """Upsert article pages into the article dimension."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "ingest")
    ingest.seed_table(store, "articles", load("articles"))
    result = ingest.ingest_articles(store, load("api_pages"), base_url, as_of)
    log.info("article ingest: %s", result)
    return store.read("articles")


def scheduled_crawl_refresh(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                            as_of: dt.datetime = DEFAULT_AS_OF,
                            store: Warehouse | None = None) -> DataFrame:
    """Ingest pages into both dimensions and the fact, then rebuild the daily table."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "crawl")
    ingest.seed_table(store, "courses", load("courses"))
    ingest.seed_table(store, "articles", load("articles"))
    pages = load("api_pages")
    existing = load("course_snapshots")
    ingest.ingest_courses(store, pages, base_url, as_of, current_max_id(existing))
    ingest.ingest_articles(store, pages, base_url, as_of)
    fact = existing.unionByName(store.read("course_snapshots").select(*ingest.FACT_COLUMNS))
    store.create_view("course_sales_daily", snap.daily_sales(fact))
    rows = store.materialize_view("course_sales_daily", "course_sales_daily")
    log.info("daily table rebuilt: %d rows", rows)
    return store.read("course_sales_daily")


def latest_run_items(pages: DataFrame, base_url: str) -> DataFrame:
    """Raw extract rows of the latest crawl with a good page, per (kind, category).

    The latest run is chosen on the page keys alone (greatest captured_at,
    then run_id); only that run's bodies are parsed.
    """
    good = src.good_pages(pages)
    latest = good.groupBy("kind", "category").agg(
        F.max_by("run_id", F.struct("captured_at", "run_id")).alias("run_id"))
    chosen = src.once_per_page(good.join(latest, ["kind", "category", "run_id"], "left_semi"))
    courses = src.explode_items(chosen, "course").select(
        "kind", "category", "page", "position", F.col("item._id").alias("id"),
        F.col("item.title").alias("title"),
        norm.entity_link(base_url, "/courses/", F.col("item._id")).alias("link"),
        F.col("item.publishTime").alias("time_text"), F.lit(None).cast("string").alias("tags"))
    articles = src.explode_items(chosen, "article").select(
        "kind", "category", "page", "position", F.col("item._id").alias("id"),
        F.col("item.title").alias("title"),
        norm.entity_link(base_url, "/contents/articles/", F.col("item._id")).alias("link"),
        F.col("item.publishedAt").alias("time_text"),
        F.when(F.col("item.productTags").isNotNull(), F.to_json("item.productTags"))
        .alias("tags"))
    return courses.unionByName(articles)


def export_raw_catalog_csv(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                           export_path: str | None = None) -> DataFrame:
    """Write the latest crawl of each kind and category as one CSV per kind and category."""
    from salesloom.session import work_path
    from salesloom.sinks import csv as csvio
    load = tables(spark, tables_dir)
    rows = latest_run_items(load("api_pages"), base_url)
    path = export_path or work_path(spark, "raw-catalog-csv")
    csvio.write_csv(rows, path, partition_by=["kind", "category"], one_file_per_key=True)
    return rows
