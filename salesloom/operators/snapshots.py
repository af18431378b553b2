"""Operators over the append-only sales snapshot fact.

The fact has one row per (course, capture) with a *cumulative* ``sold_num``.
Daily rows pick one snapshot per course and UTC day, the trend adds lag and a
seven-row moving mean per course, and the summary aggregates per day.

Skew: one course can hold a large share of the fact. Every per-course step
first collapses the fact to at most one row per (course, day), so the
per-course windows see at most one row per day of the span, whatever the
course's share of raw rows. The top-1 per (course, day) is a window whose
limit Spark applies on both sides of the shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.functions.columns import HIDDEN_PRICE, positive_or_zero, utc_date

DAY = "captured_date"


def with_captured_date(snapshots: DataFrame, ts: str = "captured_at") -> DataFrame:
    """Add ``captured_date``, the UTC day of the capture time."""
    return snapshots.withColumn(DAY, utc_date(ts))


def _daily_winners(snapshots: DataFrame) -> DataFrame:
    ranked = Window.partitionBy("course_id", DAY).orderBy(
        F.col("sold_num").desc_nulls_last(), F.col("captured_at").desc(), F.col("id").desc())
    return (with_captured_date(snapshots)
            .withColumn("_rank", F.row_number().over(ranked))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def daily_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per course and UTC day, no price filter.

    The winner has the highest ``sold_num`` (NULL lowest), then the latest
    capture, then the highest id; it need not be the day's last snapshot.
    """
    return _daily_winners(snapshots.select("id", "course_id", "price", "sold_num", "captured_at")) \
        .select("course_id", DAY, "price", "sold_num")


def priced(snapshots: DataFrame, sentinel: int = HIDDEN_PRICE) -> DataFrame:
    """Rows with a real listed price: drops hidden courses and NULL prices."""
    return snapshots.filter(F.col("price") < F.lit(sentinel))


def daily_sales(snapshots: DataFrame, sentinel: int = HIDDEN_PRICE) -> DataFrame:
    """Daily rows of priced snapshots with ``revenue = price * sold_num``.

    The price filter runs before ranking. Revenue uses the cumulative count,
    so it is the value of all units sold so far at today's price.
    """
    base = priced(snapshots.select("id", "course_id", "price", "sold_num", "captured_at"),
                  sentinel)
    return (_daily_winners(base)
            .select("course_id", DAY, "price", "sold_num",
                    (F.col("price") * F.col("sold_num")).alias("revenue")))


def sales_trend(daily: DataFrame) -> DataFrame:
    """Daily rows with the previous row's count, its change and a 7-row revenue mean.

    'Previous' is the previous daily row of the course, however many days
    earlier; the first delta is NULL and negative deltas are kept. The mean
    covers the current and up to six preceding rows and skips NULL revenue.
    """
    by_course = Window.partitionBy("course_id").orderBy(DAY)
    last_seven = by_course.rowsBetween(-6, Window.currentRow)
    prev = F.lag("sold_num").over(by_course)
    revenue_sum = F.sum("revenue").over(last_seven)
    revenue_n = F.count("revenue").over(last_seven)
    return daily.select(
        "course_id", DAY, "price", "sold_num", "revenue",
        prev.alias("prev_sold_num"),
        (F.col("sold_num") - prev).alias("daily_sales"),
        F.try_divide(revenue_sum.cast("double"), revenue_n).alias("revenue_7day_avg"))


def daily_summary(trend: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per day: active courses, total and mean revenue, units gained, build stamp.

    Trend rows are unique per (course, day), so counting rows per day counts
    distinct courses without a distinct aggregation. A course with NULL
    revenue is active but left out of the mean; negative and NULL deltas count
    as zero units gained.
    """
    return (trend.groupBy(DAY)
            .agg(F.count("course_id").alias("active_courses"),
                 F.sum("revenue").alias("total_revenue"),
                 F.try_divide(F.sum("revenue").cast("double"), F.count("revenue"))
                 .alias("avg_revenue_per_course"),
                 F.sum(positive_or_zero("daily_sales")).cast("bigint").alias("total_daily_sales"))
            .select(DAY, "active_courses", "total_revenue", "avg_revenue_per_course",
                    F.coalesce("total_daily_sales", F.lit(0).cast("bigint"))
                    .alias("total_daily_sales"),
                    F.lit(as_of).cast("timestamp").alias("created_at")))


def latest_snapshot(snapshots: DataFrame, day: dt.date) -> DataFrame:
    """Each course's latest snapshot on ``day``; all rows tied on that time are kept."""
    on_day = snapshots.filter(
        (F.col("captured_at") >= F.lit(dt.datetime.combine(day, dt.time())))
        & (F.col("captured_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1),
                                                            dt.time()))))
    latest = on_day.groupBy("course_id").agg(F.max("captured_at").alias("captured_at"))
    return on_day.join(latest, ["course_id", "captured_at"], "left_semi") \
        .select("id", "course_id", "price", "sold_num", "captured_at", "uploaded_at")


def latest_capture_per_course(snapshots: DataFrame) -> DataFrame:
    """Latest capture time and row count per course."""
    return snapshots.groupBy("course_id").agg(
        F.max("captured_at").alias("last_captured_at"),
        F.count(F.lit(1)).alias("snapshots"))


def dedup_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop rerun copies: rows equal in course, time, price and count keep the lowest id.

    Grouping keys compare NULL as equal to NULL. One aggregation keeps the
    first row of each group; its partial step before the shuffle means that a
    hot course or a group of many copies never lands whole in one task.
    """
    keys = ["course_id", "captured_at", "price", "sold_num"]
    first = snapshots.groupBy(*keys).agg(F.min(F.struct("id", "uploaded_at")).alias("first"))
    return first.select("first.id", "course_id", "price", "sold_num", "captured_at", "first.uploaded_at")


def _steps(snapshots: DataFrame, value: str, is_step: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows for which ``is_step(previous, value)`` holds; ``previous`` is the course's last non-NULL value before.

    Order per course is (captured_at, id). Rather than one window over a whole
    course (a hot course would sit in one task), neighbours are found per
    (course, day). Only the first and last row of each day go on to a window
    per course, where a day's first row finds the last one of an earlier day.
    """
    order = ["captured_at", "id"]
    day = Window.partitionBy("course_id", DAY).orderBy(*order)
    near = (with_captured_date(snapshots.filter(F.col(value).isNotNull()))
            .withColumn("previous", F.lag(value).over(day))
            .withColumn("_edge", F.col("previous").isNull() | F.lead(value).over(day).isNull())
            .filter(F.col("_edge") | is_step(F.col("previous"), F.col(value))))
    # Other steps stay grouped by their day: they have their previous value already.
    days = Window.partitionBy("course_id", F.when(~F.col("_edge"), F.col(DAY))).orderBy(*order)
    return (near.withColumn("previous", F.coalesce("previous", F.lag(value).over(days)))
            .filter(is_step(F.col("previous"), F.col(value))))


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose count is below the course's previous non-NULL count."""
    falls = _steps(snapshots.select("id", "course_id", "sold_num", "captured_at"), "sold_num",
                   lambda previous, now: now < previous)
    return falls.select("id", "course_id", "captured_at", F.col("previous").alias("prev_sold_num"), "sold_num")


def price_change_log(snapshots: DataFrame, sentinel: int = HIDDEN_PRICE) -> DataFrame:
    """Every change of a course's price between consecutive priced snapshots."""
    changes = _steps(priced(snapshots.select("id", "course_id", "price", "captured_at"), sentinel), "price",
                     lambda previous, now: now != previous)
    return changes.select("id", "course_id", F.col("captured_at").alias("changed_at"),
                          F.col("previous").alias("old_price"), F.col("price").alias("new_price"))


def upload_lag_report(snapshots: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per capture day: rows, rows uploaded late, and the largest delay in seconds."""
    lag = F.unix_micros("uploaded_at") - F.unix_micros("captured_at")
    lag_seconds = F.floor(lag / F.lit(1_000_000)).cast("bigint")
    return (with_captured_date(snapshots.select("captured_at", "uploaded_at"))
            .withColumn("_lag", lag_seconds)
            .groupBy(DAY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag") > late_after_seconds).alias("late_rows"),
                 F.max("_lag").alias("max_lag_seconds")))


def missing_snapshot_days(snapshots: DataFrame) -> DataFrame:
    """Days strictly inside each course's captured range with no snapshot.

    The per-course span comes from a grouped min/max, candidate days are
    generated only for gaps between consecutive captured days (never a
    cartesian product), and each gap expands to exactly its missing days.
    """
    days = with_captured_date(snapshots.select("course_id", "captured_at")) \
        .select("course_id", DAY).distinct()
    nxt = F.lead(DAY).over(Window.partitionBy("course_id").orderBy(DAY))
    gaps = (days.withColumn("_next", nxt)
            .filter(F.datediff("_next", DAY) > 1))
    return gaps.select(
        "course_id",
        F.explode(F.sequence(F.date_add(DAY, 1), F.date_sub("_next", 1))).alias("missing_date"))


def approx_active_courses_per_day(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct courses per capture day."""
    return (with_captured_date(snapshots.select("course_id", "captured_at"))
            .groupBy(DAY)
            .agg(F.approx_count_distinct("course_id", rsd).cast("double")
                 .alias("approx_courses")))


def approx_sold_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per day.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches across the shuffle; its rank error is 1/accuracy of n.
    """
    return (daily.groupBy(DAY)
            .agg(F.count("sold_num").alias("n"),
                 F.percentile_approx("sold_num", 0.5, accuracy).cast("int").alias("p50"),
                 F.percentile_approx("sold_num", 0.9, accuracy).cast("int").alias("p90")))


def weekly_units_gained(trend: DataFrame, days: int = 7) -> DataFrame:
    """Units gained per course over the ``days`` calendar days ending on each capture day.

    Sums the positive daily changes of trend rows whose date lies within the
    window (a date range, not a row count, so missing days shorten it). The
    window runs per course over daily rows, at most one per day of the span.
    """
    by_date = Window.partitionBy("course_id").orderBy(F.unix_date(DAY)).rangeBetween(
        -(days - 1), Window.currentRow)
    return trend.select(
        "course_id", DAY,
        F.sum(positive_or_zero("daily_sales")).over(by_date).cast("bigint").alias("units_7d"))


def price_change_effect(trend: DataFrame, days: int = 7) -> DataFrame:
    """For each change of a course's daily price, the units gained just before and just after.

    The ``days`` calendar days up to and including the change count as before,
    the next ``days`` as after. Falling and missing counts add nothing.
    """
    by_course = Window.partitionBy("course_id").orderBy(DAY)
    by_date = Window.partitionBy("course_id").orderBy(F.unix_date(DAY))
    gained = F.sum(positive_or_zero("daily_sales"))
    return (trend.select(
        "course_id", DAY, F.lag("price").over(by_course).alias("old_price"), F.col("price").alias("new_price"),
        F.coalesce(gained.over(by_date.rangeBetween(1 - days, 0)), F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce(gained.over(by_date.rangeBetween(1, days)), F.lit(0)).cast("bigint").alias("units_after"))
        .filter(F.col("old_price") != F.col("new_price")))
