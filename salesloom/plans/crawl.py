"""Crawl jobs: request the planned pages of every run and land the responses."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans.common import tables
from salesloom.session import stored
from salesloom.sinks.tables import Warehouse, current_max_id
from salesloom.sources import fetch, pages

log = logging.getLogger(__name__)

LANDED = ["page_id", "run_id", "kind", "category", "page", "status_code", "body", "captured_at", "fetched_at", "landed_at"]

# What lands of every run, in SQL over crawl_probes and api_responses_recorded, without ids and times.
LANDED_RESPONSES_SQL = """
WITH m AS (
  SELECT run_id, kind, category,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.limit') AS DOUBLE) END AS lim,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.count') AS DOUBLE) END AS cnt
  FROM crawl_probes),
p AS (SELECT run_id, kind, category, CAST(unnest(generate_series(1, CAST(ceil(cnt / lim) AS BIGINT))) AS INTEGER) AS page
      FROM m WHERE lim > 0 AND cnt > 0),
r AS (SELECT * FROM api_responses_recorded QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY response_id) = 1),
j AS (SELECT p.*, r.status_code, r.body, r.response_id FROM p LEFT JOIN r ON r.run_id = p.run_id AND r.page = p.page)
SELECT run_id, kind, category, page, status_code, body FROM j
WHERE run_id NOT IN (SELECT run_id FROM j WHERE response_id IS NULL)
"""

# What a repair adds: good recorded answers to planned pages that never landed well, without ids and times.
REPAIRED_PAGES_SQL = """
WITH m AS (
  SELECT run_id, kind, category,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.limit') AS DOUBLE) END AS lim,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$._metadata.count') AS DOUBLE) END AS cnt
  FROM crawl_probes),
p AS (SELECT DISTINCT run_id, kind, category, CAST(unnest(generate_series(1, CAST(ceil(cnt / lim) AS BIGINT))) AS INTEGER) AS page
      FROM m WHERE lim > 0 AND cnt > 0),
r AS (SELECT * FROM api_responses_recorded QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY response_id) = 1)
SELECT p.run_id, p.kind, p.category, p.page, r.status_code, r.body
FROM p JOIN r ON r.run_id = p.run_id AND r.page = p.page
WHERE r.status_code = 200 AND NOT EXISTS (
  SELECT 1 FROM api_pages a WHERE a.status_code = 200 AND a.run_id = p.run_id AND a.page = p.page)
"""


def land_responses(store: Warehouse, responses: DataFrame, load: str) -> DataFrame:
    """Land what ``fetch.paged_scan`` brought in the store's ``api_pages``; returns this load's pages as stored.

    Runs that were broken off land nothing and are listed in ``broken_runs``
    with their errors. Pages with a status other than 200 land as they are and
    are listed in ``rejected_pages`` too. Landing a load again replaces it.
    """
    whole = responses.where("not broken")
    earlier = store.read("api_pages").where(F.col("load_id") != load) if store.exists("api_pages") else None
    start = current_max_id(earlier, "page_id") + 1 if earlier else 1
    landed_at = F.greatest("fetched_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    numbered = whole.withColumn("page_id", F.monotonically_increasing_id() + start).withColumn("landed_at", landed_at)
    landed = store.replace_load("api_pages", numbered.select(*LANDED), load)
    broken = (responses.where("broken").groupBy("run_id", "kind", "category")
              .agg(F.count_if(F.col("error").isNotNull()).alias("unanswered"), F.max("error").alias("error")))
    stopped = store.replace_load("broken_runs", broken, load)
    own = store.read("api_pages").where(F.col("load_id") == load).select(*LANDED)
    rejected = store.replace_load("rejected_pages", pages.rejected_pages(own), load)
    log.info("landed %d pages, %d of them rejected; %d runs broken off", landed, rejected, stopped)
    return own


def paged_scan(spark: SparkSession, tables_dir: str, store: Warehouse | None = None, partitions: int = 8) -> DataFrame:
    """Request every planned page of every crawl run, answered from recorded responses, and land the results."""
    load = tables(spark, tables_dir)
    plan = pages.page_plan(load("crawl_probes"))
    requests = fetch.with_recordings(plan, load("api_responses_recorded"))
    responses = fetch.paged_scan(requests, fetch.replayed, partitions)
    return land_responses(store or Warehouse.fresh(spark, "crawl"), responses, f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def repair_runs(store: Warehouse, landed: DataFrame, requests: DataFrame, transport: fetch.Transport,
                partitions: int) -> DataFrame:
    """Request each of ``requests`` that no good page of ``landed`` answers, and add the good answers to the store's pages.

    ``landed`` are all pages so far, those in the store included. A page without an
    answer stays open and stops no other. Answers with another status are stored in
    ``failed_repairs``, and requests without an answer in ``open_pages``. Returns the
    added pages.
    """
    started = dt.datetime.now(dt.timezone.utc)
    load = f"repair-{started:%Y%m%dT%H%M%S%f}"
    good = pages.good_pages(landed).select("run_id", "page")
    wanted = stored(requests.join(good, ["run_id", "page"], "left_anti").dropDuplicates(["run_id", "page"]), "wanted")
    answers = stored(fetch.fetch(wanted, transport, partitions), "answers")
    start = current_max_id(landed, "page_id") + 1
    added = (answers.where("status_code = 200").withColumn("page_id", F.monotonically_increasing_id() + start)
             .withColumn("captured_at", F.lit(started)).withColumn("fetched_at", F.greatest("fetched_at", "captured_at"))
             .withColumn("landed_at", F.greatest("fetched_at", F.lit(dt.datetime.now(dt.timezone.utc)))))
    keys = ["run_id", "kind", "category", "page"]
    rows = store.replace_load("api_pages", added.select(*LANDED), load)
    failed = store.replace_load("failed_repairs", answers.where("status_code <> 200").select(*keys, "status_code"), load)
    still_open = store.replace_load("open_pages", answers.where("status_code IS NULL").select(*keys, "error"), load)
    log.info("repaired %d pages; %d answered with another status, %d not at all", rows, failed, still_open)
    return store.read("api_pages").where(F.col("load_id") == load).select(*LANDED)


def repair_crawl_runs(spark: SparkSession, tables_dir: str, store: Warehouse | None = None, partitions: int = 8) -> DataFrame:
    """Request planned pages again that failed or never landed, answered from recorded responses."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "repair")
    landed = load("api_pages").select(*LANDED)
    if store.exists("api_pages"):
        landed = landed.unionByName(store.read("api_pages").select(*LANDED))
    requests = fetch.with_recordings(pages.page_plan(load("crawl_probes")), load("api_responses_recorded"))
    return repair_runs(store, landed, requests, fetch.replayed, partitions)
