"""Article engagement: views and claps of each crawl, and their daily table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.functions.columns import utc_date, whole_int
from salesloom.operators.normalize import ITEM_ORDER
from salesloom.plans import ingest
from salesloom.plans.catalog_sql import ARTICLE_ITEMS, ARTICLE_COUNTERS
from salesloom.plans.common import DEFAULT_AS_OF, tables
from salesloom.schemas import ARTICLES
from salesloom.sinks.tables import Warehouse, current_max_id, with_new_ids
from salesloom.sources.pages import rejected_pages

log = logging.getLogger(__name__)

FACT_COLUMNS = ["id", "article_id", "view_count", "clap_total", "captured_at", "uploaded_at"]

# The daily table over the stored snapshots and those of the landed pages.
ARTICLE_ENGAGEMENT_SQL = f"""
WITH {ARTICLE_ITEMS},
f AS (SELECT article_id, view_count, clap_total, captured_at FROM article_snapshots
      UNION ALL SELECT {ARTICLE_COUNTERS}, captured_at FROM x WHERE length(json_extract_string(item, '$._id')) <= 50),
d AS (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS captured_date FROM f
      QUALIFY row_number() OVER (PARTITION BY article_id, captured_date ORDER BY view_count DESC NULLS LAST,
                                 captured_at DESC, clap_total DESC NULLS LAST) = 1)
SELECT article_id, captured_date, view_count, clap_total, view_count - lag(view_count) OVER w AS views_gained,
       clap_total - lag(clap_total) OVER w AS claps_gained
FROM d WINDOW w AS (PARTITION BY article_id ORDER BY captured_date)
"""


def daily_engagement(snapshots: DataFrame) -> DataFrame:
    """One row per article and UTC day with the counters' change since the article's previous row.

    The day's snapshot with the most views decides, then the latest, then the one
    with the most claps; NULL is lowest. Falling counters give negative changes.
    """
    best = F.max(F.struct("view_count", "captured_at", "clap_total")).alias("best")
    daily = snapshots.groupBy("article_id", utc_date("captured_at").alias("captured_date")).agg(best)
    by_article = Window.partitionBy("article_id").orderBy("captured_date")
    return (daily.select("article_id", "captured_date", "best.view_count", "best.clap_total")
            .withColumn("views_gained", F.col("view_count") - F.lag("view_count").over(by_article))
            .withColumn("claps_gained", F.col("clap_total") - F.lag("clap_total").over(by_article)))


def refresh_article_engagement(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                               store: Warehouse | None = None) -> DataFrame:
    """Append the landed pages' article counters to the fact, then rebuild the daily table.

    The store holds the snapshots added to the input fact, by load, so that the
    same pages are appended once however often the job runs. Pages with another
    status and items without a usable id are stored as rejects.
    """
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "engagement")
    pages, fact = load("api_pages"), load("article_snapshots").select(*FACT_COLUMNS)
    run = ingest.load_id(as_of, pages)
    skipped = store.replace_load("rejected_article_pages", rejected_pages(pages, "article"), run)
    item = F.col("item")
    rows = ingest.landed_items(pages, "article").select(
        *ITEM_ORDER, item["_id"].alias("article_id"), whole_int(item["viewCount"]).alias("view_count"),
        whole_int(item["clapTotal"]).alias("clap_total"), F.lit(as_of).cast("timestamp").alias("uploaded_at"))
    usable = F.coalesce(F.length("article_id") <= ARTICLES.max_lengths["id"], F.lit(False))
    rejected = store.replace_load("rejected_article_items", rows.where(~usable), run)
    start = current_max_id(fact)
    if store.exists("article_snapshots"):
        start = max(start, current_max_id(store.read("article_snapshots").where(F.col("load_id") != run)))
    numbered = with_new_ids(rows.where(usable), start, ITEM_ORDER)
    added = store.replace_load("article_snapshots", numbered.select(*FACT_COLUMNS), run)
    log.info("appended %d article snapshots; skipped %d pages and %d items", added, skipped, rejected)
    whole = fact.unionByName(store.read("article_snapshots").select(*FACT_COLUMNS))
    store.overwrite("article_engagement_daily", daily_engagement(whole))
    return store.read("article_engagement_daily")
