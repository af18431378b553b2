"""Product items to typed catalogue rows, and the rules stored rows must meet.

Inputs are the rows of ``sources.pages.explode_items``: page columns plus
``position`` and the parsed ``item`` struct. Every mapping is one ``select``
of struct paths; an absent key, an explicit null or a null parent object
gives NULL, and unknown keys are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.columns import (entity_link, flatten_tag_names, parse_iso_timestamp,
                                         to_price, whole_int)
from salesloom.schemas import SNAPSHOTS, TableSpec

# Order in which catalogue items are applied: later items win.
ITEM_ORDER = ["captured_at", "category", "run_id", "page", "position"]


def _i(path: str) -> Column:
    node = F.col("item")
    for part in path.split("."):
        node = node[part]
    return node


def course_rows(items: DataFrame, base_url: str, as_of: dt.datetime,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """The 19 course columns (plus the item's page keys and ``keep``) per course item."""
    return items.select(
        "page_id", "position", *[F.col(c).alias(f"_{c}") for c in keep],
        _i("_id").alias("id"),
        F.col("category"),
        _i("uniquename").alias("uniquename"),
        _i("title").alias("title"),
        _i("status").alias("status"),
        entity_link(base_url, "/courses/", _i("_id")).alias("link"),
        to_price(_i("price")).alias("price"),
        to_price(_i("preOrderedPrice")).alias("preordered_price"),
        _i("averageRating").alias("average_rating"),
        whole_int(_i("numRating")).alias("num_rating"),
        _i("owner.name").alias("owner_name"),
        whole_int(_i("numSoldTickets")).alias("sold_num"),
        whole_int(_i("bookmarkCount")).alias("bookmark_count"),
        _i("metaDescription").alias("meta_description"),
        _i("coverImage.url").alias("cover_image"),
        parse_iso_timestamp(_i("incubateTime")).alias("incubate_time"),
        parse_iso_timestamp(_i("publishTime")).alias("publish_time"),
        whole_int(_i("totalVideoLengthInSeconds")).alias("video_length"),
        F.lit(as_of).cast("timestamp").alias("uploaded_at"),
    )


def article_rows(items: DataFrame, base_url: str, as_of: dt.datetime,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """The 19 article columns (plus the item's page keys and ``keep``) per article item."""
    return items.select(
        "page_id", "position", *[F.col(c).alias(f"_{c}") for c in keep],
        _i("_id").alias("id"),
        F.col("category"),
        _i("type").alias("type"),
        _i("title").alias("title"),
        _i("group.title").alias("group_title"),
        _i("group.uniquename").alias("group_uniquename"),
        _i("group.subGroup.title").alias("subgroup_title"),
        _i("group.subGroup.uniquename").alias("subgroup_uniquename"),
        entity_link(base_url, "/contents/articles/", _i("_id")).alias("link"),
        flatten_tag_names(_i("productTags")).alias("tags"),
        _i("creator.name").alias("creator_name"),
        whole_int(_i("viewCount")).alias("view_count"),
        whole_int(_i("clapTotal")).alias("clap_total"),
        _i("previewDescription").alias("preview_description"),
        _i("coverImage.url").alias("cover_image"),
        parse_iso_timestamp(_i("createdAt")).alias("created_at"),
        parse_iso_timestamp(_i("updatedAt")).alias("updated_at"),
        parse_iso_timestamp(_i("publishedAt")).alias("publish_at"),
        F.lit(as_of).cast("timestamp").alias("uploaded_at"),
    )


def raw_article_rows(items: DataFrame, base_url: str) -> DataFrame:
    """The 18-column raw form of article items: values as sent, times as text, tags nested."""
    return items.select(
        "page_id", "position",
        _i("_id").alias("id"),
        F.col("category"),
        _i("type").alias("type"),
        _i("title").alias("title"),
        _i("group.title").alias("group_title"),
        _i("group.uniquename").alias("group_uniquename"),
        _i("group.subGroup.title").alias("subgroup_title"),
        _i("group.subGroup.uniquename").alias("subgroup_uniquename"),
        entity_link(base_url, "/contents/articles/", _i("_id")).alias("link"),
        _i("productTags").alias("tags"),
        _i("creator.name").alias("creator_name"),
        _i("viewCount").alias("view_count"),
        _i("clapTotal").alias("clap_total"),
        _i("previewDescription").alias("preview_description"),
        _i("coverImage.url").alias("cover_image"),
        _i("createdAt").alias("created_at"),
        _i("updatedAt").alias("updated_at"),
        _i("publishedAt").alias("publish_at"),
    )


def raw_course_rows(items: DataFrame, base_url: str) -> DataFrame:
    """The 18-column raw form of course items: values as sent, times as text."""
    return items.select(
        "page_id", "position",
        _i("_id").alias("id"),
        F.col("category"),
        _i("uniquename").alias("uniquename"),
        _i("title").alias("title"),
        _i("status").alias("status"),
        entity_link(base_url, "/courses/", _i("_id")).alias("link"),
        _i("price").alias("price"),
        _i("preOrderedPrice").alias("preordered_price"),
        _i("averageRating").alias("average_rating"),
        _i("numRating").alias("num_rating"),
        _i("owner.name").alias("owner_name"),
        _i("numSoldTickets").alias("sold_num"),
        _i("bookmarkCount").alias("bookmark_count"),
        _i("metaDescription").alias("meta_description"),
        _i("coverImage.url").alias("cover_image"),
        _i("incubateTime").alias("incubate_time"),
        _i("publishTime").alias("publish_time"),
        _i("totalVideoLengthInSeconds").alias("video_length"),
    )


def snapshot_rows(items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One sales snapshot per course item whose id the fact can hold, keeping the item order keys."""
    return (items.filter(F.length(_i("_id")) <= SNAPSHOTS.max_lengths["course_id"])
            .select(*ITEM_ORDER,
                    _i("_id").alias("course_id"),
                    to_price(_i("price")).alias("price"),
                    whole_int(_i("numSoldTickets")).alias("sold_num"),
                    F.col("captured_at"),
                    F.lit(as_of).cast("timestamp").alias("uploaded_at")))


def snapshot_rejects(items: DataFrame) -> DataFrame:
    """Course items that give no snapshot, as their id is missing or too long."""
    failed = F.when(_i("_id").isNull(), "course_id_null").otherwise("course_id_too_long")
    return (items.filter(F.coalesce(F.length(_i("_id")) > SNAPSHOTS.max_lengths["course_id"], F.lit(True)))
            .select(*ITEM_ORDER, _i("_id").alias("course_id"), failed.alias("failed")))


def rule_violations(spec: TableSpec) -> Column:
    """Names of the spec's rules a row breaks, in declared order (empty when none).

    ``<key>_null`` for a NULL key, then ``<column>_too_long`` for each length
    limit, counted in characters; a NULL value breaks no length rule.
    """
    checks = [F.when(F.col(k).isNull(), F.lit(f"{k}_null")) for k in spec.key]
    checks += [F.when(F.length(F.col(c)) > limit, F.lit(f"{c}_too_long"))
               for c, limit in spec.max_lengths.items()]
    return F.array_compact(F.array(*checks))


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with ``failed``, the broken rule names, cast to the spec's column types."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    extra = [c for c in rows.columns if c not in spec.columns]
    return rows.select(*extra, *typed).withColumn("failed", rule_violations(spec))


def split_conforming(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows meeting every rule, rejected rows with their ``failed`` reasons)."""
    checked = conform(rows, spec)
    good = checked.filter(F.size("failed") == 0).drop("failed")
    bad = checked.filter(F.size("failed") > 0)
    return good, bad


class NonConformingRows(ValueError):
    """Strict conformance found rows that break the table's rules."""


def require_conforming(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Strict mode: fail before writing if any row breaks a rule."""
    good, bad = split_conforming(rows, spec)
    sample = bad.select(*spec.key, "failed").limit(5).collect()
    if sample:
        raise NonConformingRows(f"{spec.name}: rows break declared rules, e.g. {sample}")
    return good
