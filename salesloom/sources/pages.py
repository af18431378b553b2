"""Landed API pages: the crawl plan, status split and the product envelope.

Pages land as one row per HTTP response (``page_id, run_id, kind, category,
page, status_code, body, captured_at, ...``). Bodies are parsed once with a
declared schema (``from_json``, no inference), and the product arrays are
unnested with their 0-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesloom.schemas import PAGE_ENVELOPE, PROBE_ENVELOPE, nested_struct
from salesloom.session import stored

PAGE_KEYS = ["page_id", "run_id", "kind", "category", "page"]

# Path of each kind's product array inside a page envelope.
PRODUCT_PATHS = {"course": "data.courseData.products", "article": "data.articleData.products"}


def page_plan(probes: DataFrame, first_page: int = 1) -> DataFrame:
    """Pages to fetch per crawl run: ``first_page .. first_page + n - 1``.

    ``n = ceil(count / limit)`` from the probe's ``_metadata``; the probe's
    status is not checked, and a missing or zero limit, a missing count or a
    count of zero or less gives no pages. The filter runs before ``sequence``,
    which would otherwise count down for n = 0.
    """
    meta = F.from_json("body", PROBE_ENVELOPE)["_metadata"]
    planned = (probes.select("run_id", "kind", "category",
                             meta["limit"].alias("_limit"), meta["count"].alias("_count"))
               .filter((F.col("_limit") > 0) & (F.col("_count") > 0))
               .withColumn("_n", F.ceil(F.col("_count") / F.col("_limit")).cast("int")))
    return planned.select(
        "run_id", "kind", "category",
        F.explode(F.sequence(F.lit(first_page),
                             F.lit(first_page) + F.col("_n") - 1)).alias("page"))


def status_split(pages: DataFrame) -> DataFrame:
    """Every page with ``accepted`` = status 200; rejects are reported, not retried."""
    return pages.select(*PAGE_KEYS, "status_code",
                        (F.col("status_code") == 200).alias("accepted"))


def good_pages(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Status-200 pages, optionally of one kind."""
    ok = pages.filter(F.col("status_code") == 200)
    return ok.filter(F.col("kind") == kind) if kind else ok


def rejected_pages(pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Pages that are skipped: any status other than 200."""
    bad = pages.filter(F.col("status_code") != 200)
    return (bad.filter(F.col("kind") == kind) if kind else bad).select(*PAGE_KEYS, "status_code")


def once_per_page(pages: DataFrame) -> DataFrame:
    """Each (run_id, page) once: a page landed twice keeps its lowest page_id.

    The few surplus landings are found on the key columns alone and stored. Their
    size is known when the anti-join is planned, so they are sent to the pages,
    and page bodies stay where they are read; only a list of surplus landings
    over the session's broadcast limit is joined by a shuffle.
    """
    first = Window.partitionBy("run_id", "page").orderBy("page_id")
    surplus = stored(pages.select("run_id", "page", "page_id")
                     .withColumn("_landing", F.row_number().over(first))
                     .filter(F.col("_landing") > 1).select("page_id"), "surplus-pages")
    return pages.join(surplus, "page_id", "left_anti").select(pages.columns)


# Envelope reduced to item ids: parsing only what is read keeps the scan cheap.
_ID_ITEM = T.ArrayType(nested_struct(("_id", T.StringType())))
ID_ENVELOPE = nested_struct(("data", nested_struct(("courseData", nested_struct(("products", _ID_ITEM))),
                                       ("articleData", nested_struct(("products", _ID_ITEM))))))


def parsed(pages: DataFrame, schema: T.StructType = PAGE_ENVELOPE) -> DataFrame:
    """Pages with ``envelope``, the body parsed under the declared page schema."""
    return pages.withColumn("envelope", F.from_json("body", schema))


def products(envelope: Column, kind: str) -> Column:
    node = envelope
    for part in PRODUCT_PATHS[kind].split("."):
        node = node[part]
    return node


def envelope_for(kind: str, fields: list[str]) -> T.StructType:
    """The page schema of ``kind`` reduced to the named item fields."""
    item_type = PAGE_ENVELOPE["data"].dataType[f"{kind}Data"].dataType["products"] \
        .dataType.elementType
    item = T.StructType([item_type[f] for f in fields])
    return nested_struct(("data", nested_struct(
        (f"{kind}Data", nested_struct(("products", T.ArrayType(item)))))))


def explode_items(pages: DataFrame, kind: str, fields: list[str] | None = None) -> DataFrame:
    """One row per product of ``kind`` pages: page columns, ``position``, ``item``.

    ``fields`` limits parsing to the item fields a job reads; parsing fewer
    fields of every body is the cheaper scan.
    """
    carried = [c for c in pages.columns if c not in ("body",)]
    schema = envelope_for(kind, fields) if fields else PAGE_ENVELOPE
    p = parsed(pages.filter(F.col("kind") == kind), schema)
    return p.select(*carried, F.posexplode(products(F.col("envelope"), kind))
                    .alias("position", "item"))


def explode_envelope(pages: DataFrame) -> DataFrame:
    """Every element of every status-200 page's product array, both kinds.

    Pages landed twice appear twice under their own page_id; a page without
    the array gives no rows.
    """
    p = parsed(good_pages(pages).select(*PAGE_KEYS, "body"), ID_ENVELOPE)
    env = F.col("envelope")
    ids = (F.when(F.col("kind") == "course",
                  F.transform(products(env, "course"), lambda a: a["_id"]))
           .when(F.col("kind") == "article",
                 F.transform(products(env, "article"), lambda a: a["_id"])))
    return p.select(*PAGE_KEYS, F.posexplode(ids).alias("position", "item_id")) \
        .select("page_id", "run_id", "kind", "category", "page", "position", "item_id")


def audit_runs(probes: DataFrame, pages: DataFrame) -> DataFrame:
    """Completeness of each crawl run: planned pages by outcome, items found and items listed.

    A planned page is good if any landing of it has status 200, failed if it
    only landed otherwise, and missing if it never landed. Items are counted on
    the good landing with the lowest page_id; only counts are shuffled.
    """
    envelope = F.col("envelope")
    items = F.when(F.col("kind") == "course", F.array_size(products(envelope, "course"))) \
        .otherwise(F.array_size(products(envelope, "article")))
    landed = (parsed(pages, ID_ENVELOPE)
              .select("run_id", "page", F.when(F.col("status_code") == 200, F.struct(
                  "page_id", F.coalesce(items, F.lit(0)).alias("items"))).alias("good"))
              .groupBy("run_id", "page").agg(F.min("good").alias("good"), F.lit(True).alias("landed")))
    good, seen = F.col("good").isNotNull(), F.col("landed").isNotNull()
    counts = (page_plan(probes).select("run_id", "page").distinct()
              .join(landed, ["run_id", "page"], "left").groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("planned_pages"), F.count_if(good).alias("good_pages"),
                   F.count_if(seen & ~good).alias("failed_pages"), F.count_if(~seen).alias("missing_pages"),
                   F.coalesce(F.sum("good.items"), F.lit(0)).alias("found_items")))
    listed = F.from_json("body", PROBE_ENVELOPE)["_metadata"]["count"].cast("bigint")
    complete = (F.col("failed_pages") + F.col("missing_pages") == 0) & (F.col("found_items") >= F.col("listed_items"))
    return (probes.select("run_id", "kind", "category", listed.alias("listed_items"))
            .join(counts, "run_id", "left").fillna(0, counts.columns[1:])
            .select("run_id", "kind", "category", "planned_pages", "good_pages", "failed_pages", "missing_pages",
                    "listed_items", "found_items", F.coalesce(complete, F.lit(False)).alias("complete")))
