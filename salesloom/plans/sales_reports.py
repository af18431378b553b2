"""Jobs that report sales per owner and launch month, and forecast them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators import sales_reports as reports
from salesloom.operators import snapshots as snap
from salesloom.plans.common import tables
from salesloom.plans.marts import SALES_TREND_SQL

# Day on which forecasts are made, days ahead, and days that the growth is fitted to.
FORECAST_DAY, HORIZON_DAYS, FITTED_DAYS = dt.date(2024, 12, 24), 7, 56

# Courses, units and takings per owner and month.
OWNER_MONTHLY_TAKINGS_SQL = f"""
SELECT owner_name, CAST(date_trunc('month', captured_date) AS DATE) AS month, count(DISTINCT course_id) AS courses,
       CAST(coalesce(sum(daily_sales) FILTER (WHERE daily_sales > 0), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(t.price * daily_sales) FILTER (WHERE daily_sales > 0), 0) AS DECIMAL(31,2)) AS takings
FROM ({SALES_TREND_SQL}) t JOIN courses c ON c.id = t.course_id GROUP BY 1, 2
"""

# Courses and units per month of publication and week since launch.
LAUNCH_SALES_CURVE_SQL = f"""
WITH r AS (
  SELECT course_id, daily_sales, captured_date, CAST(timezone('UTC', publish_time) AS DATE) AS launched
  FROM ({SALES_TREND_SQL}) t JOIN courses c ON c.id = t.course_id WHERE publish_time IS NOT NULL)
SELECT CAST(date_trunc('month', launched) AS DATE) AS cohort_month,
       CAST(floor((captured_date - launched) / 7.0) AS INTEGER) AS week, count(DISTINCT course_id) AS courses,
       CAST(coalesce(sum(daily_sales) FILTER (WHERE daily_sales > 0), 0) AS BIGINT) AS units,
       coalesce(sum(daily_sales) FILTER (WHERE daily_sales > 0), 0) / count(DISTINCT course_id) AS units_per_course
FROM r GROUP BY 1, 2
"""


def owner_monthly_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and money taken per course owner and month."""
    load = tables(spark, tables_dir)
    return reports.owner_monthly_takings(snap.sales_trend(snap.daily_sales(load("course_snapshots"))), load("courses"))


def launch_sales_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How courses published in different months sell in the weeks around their launch."""
    load = tables(spark, tables_dir)
    return reports.launch_sales_curve(snap.sales_trend(snap.daily_sales(load("course_snapshots"))), load("courses"))


def forecast_course_sales(spark: SparkSession, tables_dir: str, today: dt.date = FORECAST_DAY,
                          horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each course's cumulative units sold one week ahead, from its snapshots so far."""
    load = tables(spark, tables_dir)
    return reports.forecast_sales(load("course_snapshots"), today, horizon, FITTED_DAYS)
