"""Reports over the daily sales rows: takings per owner, sales after launch, forecasts.

Each takes the rows of ``snapshots.sales_trend`` or the fact itself. A course
with many rows is summed before the shuffle, and distinct courses are counted
in two steps, so that no task gets all rows of a month or an owner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.columns import positive_or_zero, utc_date

DAY = "captured_date"


def owner_monthly_takings(trend: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course owner and month: courses with a row, units gained and the money they brought in.

    Takings use the units gained, not the cumulative count that revenue in the
    daily marts is made of. Owners compare exactly, and courses without one form a
    group of their own; rows of unknown courses drop out.
    """
    units = positive_or_zero("daily_sales")
    owners = courses.select(F.col("id").alias("course_id"), "owner_name")
    return (trend.join(owners, "course_id")
            .groupBy("owner_name", F.trunc(DAY, "month").alias("month"))
            .agg(F.count_distinct("course_id").alias("courses"), F.sum(units).cast("bigint").alias("units"),
                 F.sum(F.col("price") * units).cast("decimal(31,2)").alias("takings")))


def launch_sales_curve(trend: DataFrame, courses: DataFrame) -> DataFrame:
    """Per month of publication and week since launch: courses with a row and the units they gained.

    Week 0 is the launch day and the six days after it; earlier weeks are
    negative and hold advance sales. Courses without a publication time drop out.
    """
    launched = utc_date("publish_time")
    launches = courses.where(F.col("publish_time").isNotNull()).select(F.col("id").alias("course_id"), launched.alias("launched"))
    week = F.floor(F.date_diff(DAY, "launched") / 7).cast("int")
    return (trend.join(launches, "course_id")
            .groupBy(F.trunc("launched", "month").alias("cohort_month"), week.alias("week"))
            .agg(F.count_distinct("course_id").alias("courses"),
                 F.sum(positive_or_zero("daily_sales")).cast("bigint").alias("units"))
            .withColumn("units_per_course", F.col("units") / F.col("courses")))


def forecast_sales(snapshots: DataFrame, today: dt.date, horizon: int, window: int) -> DataFrame:
    """Forecast of each course's cumulative units sold ``horizon`` days after ``today``.

    The last day's count grows on along the straight line fitted to the highest
    counts of the ``window`` days up to today. A course with one day there, or with
    falling counts, keeps its last count.
    """
    daily = (snapshots.where(F.col("sold_num").isNotNull() & (utc_date("captured_at") <= F.lit(today)))
             .groupBy("course_id", utc_date("captured_at").alias("day")).agg(F.max("sold_num").alias("sold")))
    target = F.date_add(F.lit(today), horizon)
    age = F.date_diff("day", F.lit(today))
    slope = F.regr_slope(F.when(age > -window, F.col("sold")), age)
    return (daily.groupBy("course_id")
            .agg(F.max("day").alias("last_date"), F.max_by("sold", "day").alias("last_sold_num"), slope.alias("slope"))
            .select("course_id", "last_date", "last_sold_num", target.alias("target_date"),
                    (F.col("last_sold_num") + F.greatest(F.coalesce("slope", F.lit(0.0)), F.lit(0.0))
                     * F.date_diff(target, "last_date")).alias("predicted_sold_num")))
