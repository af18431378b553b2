"""Jobs over the hand-kept sheets (order sheet, student roster) and table profiles."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.columns import nan_to_null as nan_as_null
from salesloom.functions.ordinals import assign_ordinals
from salesloom.operators import cleaning as clean
from salesloom.operators import profile as prof
from salesloom.plans.common import tables
from salesloom.session import work_path
from salesloom.sinks import csv as csvio

log = logging.getLogger(__name__)

ROSTER = "student_scores"
ORDERS = "order_sheets"
ROSTER_COLUMNS = ["student_id", "name", "gender", "age", "department", "score", "enroll_date"]
ORDER_COLUMNS = ["order_no", "customer_name", "product_category", "unit_price", "quantity",
                 "order_date"]

# Fill values of the roster: numbers, the enrolment date and text.
FILL_NUMBER = 0
FILL_TIMESTAMP = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FILL_TEXT = "0"

# Order-sheet imputation: missing quantity and order date.
ORDER_FILL_QUANTITY = 1.0
ORDER_FILL_DATE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

PASS_THRESHOLD = 80.0

# Missing in SQL: NULL, or NaN for floating columns.
_ROSTER_MISSING = ("student_id IS NULL OR name IS NULL OR gender IS NULL OR age IS NULL "
                   "OR isnan(age) OR department IS NULL OR score IS NULL OR isnan(score) "
                   "OR enroll_date IS NULL")

# NaN turned into NULL on the order sheet.
NAN_TO_NULL_SQL = """
SELECT order_no, customer_name, product_category,
       CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity, order_date
FROM order_sheets
"""

# Pass flag of each roster row.
FLAG_PASSED_SQL = """
SELECT student_id, name, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
       coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END > 80, false) AS passed
FROM student_scores
"""

# Roster rows missing any value.
NULL_ROWS_SQL = f"""
SELECT *, enroll_date IS NULL AS enroll_date_missing FROM student_scores
WHERE {_ROSTER_MISSING}
"""

# Complete roster rows.
DROP_NULLS_SQL = f"SELECT * FROM student_scores WHERE NOT ({_ROSTER_MISSING})"

# Roster with constant fills.
FILL_CONSTANT_SQL = """
SELECT coalesce(student_id, '0') AS student_id, coalesce(name, '0') AS name,
       coalesce(gender, '0') AS gender,
       coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, 0) AS age,
       coalesce(department, '0') AS department,
       coalesce(CASE WHEN isnan(score) THEN NULL ELSE score END, 0) AS score,
       coalesce(enroll_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS enroll_date
FROM student_scores
"""

# Mean fills: truncated mean age, exact mean price.
FILL_MEAN_SQL = """
WITH a AS (SELECT trunc(avg(CASE WHEN isnan(age) THEN NULL ELSE age END)) AS m FROM student_scores),
     p AS (SELECT avg(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS m FROM order_sheets)
SELECT 'student_scores' AS source, student_id AS key,
       coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, (SELECT m FROM a)) AS value
FROM student_scores
UNION ALL
SELECT 'order_sheets', order_no,
       coalesce(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, (SELECT m FROM p))
FROM order_sheets
"""

# Nullable integer cast of the roster ages.
CAST_COLUMNS_SQL = """
SELECT student_id, CAST(CASE WHEN isnan(age) THEN NULL ELSE age END AS BIGINT) AS age
FROM student_scores
"""

# Column profiles of both sheets.
COLUMN_PROFILE_SQL = """
SELECT 'student_scores' AS table_name, column_name, data_type, present, n - present AS missing
FROM (SELECT count(*) AS n,
        count(student_id) AS student_id, count(name) AS name, count(gender) AS gender,
        count(CASE WHEN NOT isnan(age) THEN age END) AS age, count(department) AS department,
        count(CASE WHEN NOT isnan(score) THEN score END) AS score,
        count(enroll_date) AS enroll_date FROM student_scores) t
UNPIVOT (present FOR column_name IN (student_id, name, gender, age, department, score,
                                     enroll_date))
JOIN (VALUES ('student_id', 'string'), ('name', 'string'), ('gender', 'string'),
             ('age', 'double'), ('department', 'string'), ('score', 'double'),
             ('enroll_date', 'timestamp')) ty(cn, data_type) ON ty.cn = column_name
UNION ALL
SELECT 'order_sheets', column_name, data_type, present, n - present
FROM (SELECT count(*) AS n,
        count(order_no) AS order_no, count(customer_name) AS customer_name,
        count(product_category) AS product_category,
        count(CASE WHEN NOT isnan(unit_price) THEN unit_price END) AS unit_price,
        count(CASE WHEN NOT isnan(quantity) THEN quantity END) AS quantity,
        count(order_date) AS order_date FROM order_sheets) t
UNPIVOT (present FOR column_name IN (order_no, customer_name, product_category, unit_price,
                                     quantity, order_date))
JOIN (VALUES ('order_no', 'string'), ('customer_name', 'string'),
             ('product_category', 'string'), ('unit_price', 'double'), ('quantity', 'double'),
             ('order_date', 'timestamp')) ty(cn, data_type) ON ty.cn = column_name
"""

# Numeric summaries of the roster (quartiles interpolate between order statistics).
DESCRIBE_NUMERIC_SQL = """
WITH v AS (SELECT 'age' AS column_name, CASE WHEN isnan(age) THEN NULL ELSE age END AS x
           FROM student_scores
           UNION ALL
           SELECT 'score', CASE WHEN isnan(score) THEN NULL ELSE score END FROM student_scores)
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
"""

# Row and column counts of the catalogue and sheet tables.
TABLE_SHAPE_SQL = """
SELECT 'crawl_probes' AS table_name, count(*) AS rows, 6 AS columns FROM crawl_probes
UNION ALL SELECT 'api_pages', count(*), 10 FROM api_pages
UNION ALL SELECT 'course_snapshots', count(*), 6 FROM course_snapshots
UNION ALL SELECT 'courses', count(*), 19 FROM courses
UNION ALL SELECT 'course_updates', count(*), 20 FROM course_updates
UNION ALL SELECT 'articles', count(*), 19 FROM articles
UNION ALL SELECT 'series_responses', count(*), 8 FROM series_responses
UNION ALL SELECT 'order_sheets', count(*), 6 FROM order_sheets
UNION ALL SELECT 'student_scores', count(*), 7 FROM student_scores
"""

# Labelled row counts of the three loaded tables.
LOAD_AUDIT_COUNTS_SQL = """
SELECT 'courses' AS table_name, count(*) AS row_count FROM courses
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'course_snapshots', count(*) FROM course_snapshots
"""

# Complete roster rows with their pass flag.
CLEAN_STUDENTS_SQL = f"""
SELECT *, score > 80 AS passed FROM student_scores WHERE NOT ({_ROSTER_MISSING})
"""

# Order sheet with imputed values, amount and mean amount.
CLEAN_ORDERS_SQL = """
WITH m AS (SELECT avg(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS p
           FROM order_sheets),
f AS (SELECT order_no, customer_name, product_category,
             coalesce(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END,
                      (SELECT p FROM m)) AS unit_price,
             coalesce(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END, 1.0) AS quantity,
             coalesce(order_date, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS order_date
      FROM order_sheets)
SELECT *, unit_price * quantity AS amount, avg(unit_price * quantity) OVER () AS mean_amount
FROM f
"""

# The order sheet round-tripped through CSV is the order sheet.
CSV_ROUND_TRIP_SQL = "SELECT * FROM order_sheets"


def _roster(load) -> DataFrame:
    return load(ROSTER).select(*ROSTER_COLUMNS)


def _orders(load) -> DataFrame:
    return load(ORDERS).select(*ORDER_COLUMNS)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order sheet with NaN prices and quantities turned into NULL."""
    load = tables(spark, tables_dir)
    return clean.nans_to_nulls(_orders(load))


def flag_passed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with ``passed`` = score above 80, false when the score is missing."""
    load = tables(spark, tables_dir)
    flagged = clean.flag_above(_roster(load), "score", PASS_THRESHOLD)
    return flagged.select("student_id", "name", nan_as_null("score").alias("score"),
                          "passed")


def null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows missing any value, flagged when the enrolment date is missing."""
    load = tables(spark, tables_dir)
    return clean.null_rows(_roster(load), "enroll_date")


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with no missing value."""
    load = tables(spark, tables_dir)
    return clean.drop_missing(_roster(load))


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster with missing numbers 0, dates 1970-01-01 and text '0'."""
    load = tables(spark, tables_dir)
    return clean.fill_constants(_roster(load), FILL_NUMBER, FILL_TIMESTAMP, FILL_TEXT)


def fill_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ages filled with the truncated mean age, prices with the exact mean price."""
    load = tables(spark, tables_dir)
    ages = clean.fill_with_mean(_roster(load), "age", truncate=True).select(
        F.lit(ROSTER).alias("source"), F.col("student_id").alias("key"),
        F.col("age").alias("value"))
    prices = clean.fill_with_mean(_orders(load), "unit_price").select(
        F.lit(ORDERS).alias("source"), F.col("order_no").alias("key"),
        F.col("unit_price").alias("value"))
    return ages.unionByName(prices)


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ages as nullable integers; the strict cast is tried and refused on gaps."""
    load = tables(spark, tables_dir)
    roster = _roster(load)
    try:
        clean.strict_int(roster, "age").select("age").write.format("noop") \
            .mode("overwrite").save()
        log.info("strict cast of age accepted the table")
    except SparkRuntimeException as exc:
        log.info("strict cast of age refused the table: %s", str(exc).splitlines()[0])
    return clean.nullable_int(roster, "age").select("student_id", "age")


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet column's type, present and missing counts."""
    load = tables(spark, tables_dir)
    return prof.column_profile(_roster(load), ROSTER).unionByName(
        prof.column_profile(_orders(load), ORDERS))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of roster ages and scores."""
    load = tables(spark, tables_dir)
    return prof.describe_numeric(_roster(load), ["age", "score"])


CATALOGUE_TABLES = ["crawl_probes", "api_pages", "course_snapshots", "courses",
                    "course_updates", "articles", "series_responses", ORDERS, ROSTER]


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of every catalogue and sheet table."""
    load = tables(spark, tables_dir)
    return prof.table_shapes({name: load(name) for name in CATALOGUE_TABLES})


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three loaded tables, stacked into one audit result."""
    load = tables(spark, tables_dir)
    return prof.row_counts({name: load(name)
                            for name in ("courses", "articles", "course_snapshots")})


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order sheet by quantity, largest first, missing last, with 1-based rank."""
    load = tables(spark, tables_dir)
    orders = _orders(load)
    order = clean.sheet_order(orders, [nan_as_null("quantity").desc_nulls_last(),
                                       F.col("order_no").asc_nulls_last()])
    # Identical rows are interchangeable; their storage position breaks the tie
    # so that many copies of one row still spread over the range partitions.
    stored = load(ORDERS).select(*ORDER_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                                 F.col("_metadata.row_index").alias("_row"))
    ranked = assign_ordinals(stored, order + [F.col("_file"), F.col("_row")], "rank")
    return ranked.select("rank", *ORDER_COLUMNS)


def head_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """First ``n`` order-sheet rows by order number, ranked 1..n (a top-n report)."""
    load = tables(spark, tables_dir)
    orders = _orders(load)
    order = clean.sheet_order(orders, [F.col("order_no").asc_nulls_last()])
    top = orders.orderBy(*order).limit(n)
    return clean.ranked_top(top, order, "rank").select("rank", *ORDER_COLUMNS)


def row_at(spark: SparkSession, tables_dir: str, i: int = 0) -> DataFrame:
    """The roster row at 0-based position ``i`` of (student_id NULLs last, name, rest).

    Rows are counted range by range, so no task holds all rows before the position.
    """
    load = tables(spark, tables_dir)
    order = clean.sheet_order(_roster(load), [F.col("student_id").asc_nulls_last(),
                                              F.col("name").asc_nulls_last()])
    stored = load(ROSTER).select(*ROSTER_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                                 F.col("_metadata.row_index").alias("_row"))
    placed = assign_ordinals(stored, order + [F.col("_file"), F.col("_row")], "place", start=-1)
    return placed.where(F.col("place") == i).select(*ROSTER_COLUMNS)


def clean_orders(spark: SparkSession, tables_dir: str, category: str = "相機",
                 price_above: float = 20000.0) -> DataFrame:
    """Impute prices (mean), quantities (1) and dates, then amount and mean amount.

    Before filling, the missing values and types are profiled; the rows of one
    category and the rows priced above ``price_above`` are reported.
    """
    load = tables(spark, tables_dir)
    orders = _orders(load)
    for r in prof.column_profile(orders, ORDERS).collect():
        log.info("order sheet column %s (%s): %d present, %d missing", r["column_name"],
                 r["data_type"], r["present"], r["missing"])
    log.info("rows of category %s: %d", category,
             orders.filter(F.col("product_category") == category).count())
    filled = clean.fill_with_mean(orders, "unit_price")
    filled = filled.select(
        "order_no", "customer_name", "product_category", "unit_price",
        F.coalesce(nan_as_null("quantity"), F.lit(ORDER_FILL_QUANTITY)).alias("quantity"),
        F.coalesce("order_date", F.lit(ORDER_FILL_DATE).cast("timestamp")).alias("order_date"))
    log.info("rows priced above %s: %d", price_above,
             filled.filter(F.col("unit_price") > price_above).count())
    with_amount = filled.withColumn("amount", F.col("unit_price") * F.col("quantity"))
    mean_amount = with_amount.agg(F.avg("amount")).first()[0]
    return (with_amount.withColumn("mean_amount", F.lit(mean_amount).cast("double"))
            .orderBy(F.col("quantity").desc_nulls_last(), F.col("order_no").asc_nulls_last()))


def _labelled_roster(load) -> DataFrame:
    """Roster rows with ``label``, the 0-based position in stored row order."""
    stored = load(ROSTER).select(*ROSTER_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                                 F.col("_metadata.row_index").alias("_row"))
    return assign_ordinals(stored, [F.col("_file"), F.col("_row")], "label", start=-1) \
        .drop("_file", "_row")


def clean_students(spark: SparkSession, tables_dir: str, export_path: str | None = None
                   ) -> DataFrame:
    """Profile the roster, flag passing scores, keep complete rows and export them."""
    load = tables(spark, tables_dir)
    for r in prof.column_profile(_roster(load), ROSTER).collect():
        log.info("roster column %s (%s): %d present, %d missing", r["column_name"],
                 r["data_type"], r["present"], r["missing"])
    labelled = clean.flag_above(_labelled_roster(load), "score", PASS_THRESHOLD)
    kept = clean.drop_missing(labelled, ROSTER_COLUMNS)
    path = export_path or work_path(spark, "roster-export")
    csvio.write_indexed_csv(kept.select("label", *ROSTER_COLUMNS, "passed"), path)
    return kept.select(*ROSTER_COLUMNS, "passed")


def indexed_csv_export(spark: SparkSession, tables_dir: str, export_path: str | None = None
                       ) -> DataFrame:
    """Complete roster rows as CSV with their original row labels, read back."""
    load = tables(spark, tables_dir)
    labelled = _labelled_roster(load)
    kept = clean.drop_missing(labelled, ROSTER_COLUMNS)
    path = export_path or work_path(spark, "roster-indexed")
    csvio.write_indexed_csv(kept.select("label", *ROSTER_COLUMNS), path)
    schema = load(ROSTER).select(*ROSTER_COLUMNS).schema
    return csvio.read_indexed_csv(spark, path, schema)


def csv_round_trip(spark: SparkSession, tables_dir: str, export_path: str | None = None
                   ) -> DataFrame:
    """Write the order sheet as per-category CSV with BOM and header; read it back."""
    load = tables(spark, tables_dir)
    orders = _orders(load)
    path = export_path or work_path(spark, "orders-csv")
    csvio.write_csv(orders, path, partition_by=["product_category"])
    back = csvio.read_csv(spark, path, schema=orders.schema, partition_by=["product_category"])
    return back.select(*ORDER_COLUMNS)


_ORDER_TIES = ("customer_name ASC NULLS LAST, product_category ASC NULLS LAST, "
               "unit_price ASC NULLS LAST, quantity ASC NULLS LAST, order_date ASC NULLS LAST")

# Order sheet ranked by quantity (largest first, missing last), then order number.
SORT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(quantity) THEN NULL ELSE quantity END
                            DESC NULLS LAST, order_no ASC NULLS LAST, {_ORDER_TIES}) AS rank,
       order_no, customer_name, product_category, unit_price, quantity, order_date
FROM order_sheets
"""

# The first three order-sheet rows by order number.
HEAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY order_no ASC NULLS LAST, {_ORDER_TIES}) AS rank,
         order_no, customer_name, product_category, unit_price, quantity, order_date
  FROM order_sheets) WHERE rank <= 3
"""

# The first roster row by student id (missing last), then name, then the rest.
ROW_AT_SQL = """
SELECT student_id, name, gender, age, department, score, enroll_date FROM student_scores
ORDER BY student_id ASC NULLS LAST, name ASC NULLS LAST, gender ASC NULLS LAST,
         age ASC NULLS LAST, department ASC NULLS LAST, score ASC NULLS LAST,
         enroll_date ASC NULLS LAST
LIMIT 1
"""
