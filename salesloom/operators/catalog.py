"""Operators joining the snapshot fact with the course and article dimensions.

Dimensions are small next to the fact, but nothing here forces a broadcast:
joins are plain equi-joins and adaptive execution switches to a broadcast
when the measured dimension side is small enough, otherwise sort-merge with
skew splitting. Every fact-side step first collapses to daily rows or
per-course aggregates (partial aggregation before the shuffle), so a hot
course never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesloom.functions.columns import positive_or_zero, utc_date
from salesloom.schemas import COURSES


def orphan_snapshots(snapshots: DataFrame, courses: DataFrame) -> DataFrame:
    """Snapshot course ids absent from the dimension, with their row counts."""
    per_course = snapshots.groupBy("course_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_course.join(courses.select(F.col("id").alias("course_id")), "course_id",
                           "left_anti")


def foreign_key_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def snapshots_with_course(daily: DataFrame, courses: DataFrame) -> DataFrame:
    """Daily rows with the course's title, category, owner and publish time."""
    dim = courses.select(F.col("id").alias("course_id"), "title", "category", "owner_name",
                         "publish_time")
    return daily.join(dim, "course_id", "inner")


def category_daily_revenue(enriched: DataFrame) -> DataFrame:
    """Per (category, day): priced course rows and their total revenue."""
    return enriched.groupBy("category", "captured_date").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("revenue").alias("total_revenue"))


def category_revenue_share(enriched: DataFrame) -> DataFrame:
    """Each priced course's share of its category's revenue per day; NULL where that sum is 0.

    The sums are joined to the rows, so a large category is never gathered in one task.
    """
    keys = ["category", "captured_date"]
    totals = enriched.groupBy(*keys).agg(F.sum("revenue").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return enriched.join(totals, keys).select(*keys, "course_id", "revenue", share.alias("share"))


def top_courses_by_units(trend: DataFrame, courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses per category with the most units gained (a top-k report).

    Units gained sum the positive daily deltas. Ranking is per category over
    one row per course; the window's top-k limit is applied before the
    shuffle as well as after it.
    """
    gained = trend.groupBy("course_id").agg(
        F.sum(positive_or_zero("daily_sales")).cast("bigint").alias("units_gained"))
    with_category = gained.join(courses.select(F.col("id").alias("course_id"), "category"),
                                "course_id", "inner")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(
        F.col("units_gained").desc(), F.col("course_id").asc()))
    return (with_category.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("category", "rank", "course_id", "units_gained"))


def stale_courses(courses: DataFrame, snapshots: DataFrame, as_of_day: dt.date,
                  days: int = 7) -> DataFrame:
    """Published courses whose latest snapshot is dated before as_of_day − days, or none."""
    published = courses.filter(F.upper(F.trim(F.col("status"))) == "PUBLISHED") \
        .select("id")
    latest = snapshots.groupBy(F.col("course_id").alias("id")).agg(
        F.max("captured_at").alias("last_captured_at"))
    cutoff = as_of_day - dt.timedelta(days=days)
    return (published.join(latest, "id", "left")
            .filter(F.col("last_captured_at").isNull()
                    | (utc_date("last_captured_at") < F.lit(cutoff)))
            .select("id", "last_captured_at"))


def article_tag_counts(articles: DataFrame) -> DataFrame:
    """Distinct articles carrying each tag; empty slots and NULL tags ignored."""
    tags = articles.select("id", F.explode(F.split(F.col("tags"), ",", -1)).alias("tag")) \
        .filter(F.col("tag") != "")
    return tags.groupBy("tag").agg(F.count_distinct("id").alias("articles"))


def primary_key_violations(batch: DataFrame, key: str = "id") -> DataFrame:
    """Key values occurring more than once, plus one row for NULL keys if any."""
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col(key).isNull() | (F.col("occurrences") > 1))


def _as_text(column: str, data_type: T.DataType):
    c = F.col(column)
    if isinstance(data_type, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_changes(current: DataFrame, batch: DataFrame, key: str = "id",
                   order: str = "seq") -> DataFrame:
    """Per existing key: columns whose value the batch's last row changes.

    NULL against a value counts as a change, NULL against NULL does not.
    Values are reported as text (decimals keep their two places, timestamps
    as 'yyyy-MM-dd HH:mm:ss').
    """
    compared = [f for f in COURSES.schema.fields if f.name not in (key, "uploaded_at")]
    payload = F.struct(*[F.col(f.name) for f in compared])
    winners = (batch.filter(F.col(key).isNotNull()).groupBy(key)
               .agg(F.max_by(payload, F.col(order)).alias("_new")))
    old = current.select(key, F.struct(*[F.col(f.name) for f in compared]).alias("_old"))
    paired = winners.join(old, key, "inner")
    diffs = F.array(*[
        F.when(~F.col("_old")[f.name].eqNullSafe(F.col("_new")[f.name]),
               F.struct(F.lit(f.name).alias("column_name"),
                        _as_text(f"_old.{f.name}", f.dataType).alias("old_value"),
                        _as_text(f"_new.{f.name}", f.dataType).alias("new_value")))
        for f in compared])
    return paired.select(key, F.inline(F.array_compact(diffs)))
