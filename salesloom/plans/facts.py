"""Jobs over the snapshot fact and the dimensions: checks, logs and reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators import catalog as cat
from salesloom.operators import snapshots as snap
from salesloom.operators.normalize import require_conforming, rule_violations, split_conforming
from salesloom.plans.common import DEFAULT_TODAY, tables
from salesloom.plans.ingest import batch_name, seed_table
from salesloom.schemas import COURSES
from salesloom.sinks.tables import Warehouse, upsert_rows

_UTC_DATE = "CAST(timezone('UTC', captured_at) AS DATE)"

# Latest snapshot per course on the last capture day, ties kept.
LATEST_SNAPSHOT_SQL = f"""
WITH d AS (SELECT * FROM course_snapshots WHERE {_UTC_DATE} = DATE '{DEFAULT_TODAY}')
SELECT id, course_id, price, sold_num, captured_at, uploaded_at FROM d
WHERE captured_at = (SELECT max(captured_at) FROM d d2 WHERE d2.course_id = d.course_id)
"""

# Latest capture and row count per course.
LATEST_CAPTURE_PER_COURSE_SQL = """
SELECT course_id, max(captured_at) AS last_captured_at, count(*) AS snapshots
FROM course_snapshots GROUP BY course_id
"""

# First-uploaded copy (lowest id) of each capture.
DEDUP_SNAPSHOTS_SQL = """
SELECT id, course_id, price, sold_num, captured_at, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id, captured_at, price, sold_num
                               ORDER BY id) AS rn FROM course_snapshots) WHERE rn = 1
"""

# Snapshots whose count falls below the previous non-NULL count of the course.
COUNTER_REGRESSIONS_SQL = """
SELECT id, course_id, captured_at, prev_sold_num, sold_num FROM (
  SELECT *, last_value(sold_num IGNORE NULLS) OVER (
      PARTITION BY course_id ORDER BY captured_at, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_sold_num
  FROM course_snapshots) WHERE sold_num < prev_sold_num
"""

# Price changes between consecutive priced snapshots.
PRICE_CHANGE_LOG_SQL = """
SELECT id, course_id, captured_at AS changed_at, old_price, price AS new_price FROM (
  SELECT *, lag(price) OVER (PARTITION BY course_id ORDER BY captured_at, id) AS old_price
  FROM course_snapshots WHERE price < 999999) WHERE old_price <> price
"""

# Late uploads per capture day.
UPLOAD_LAG_REPORT_SQL = f"""
SELECT {_UTC_DATE} AS captured_date, count(*) AS rows,
       count(*) FILTER (WHERE floor((epoch_us(uploaded_at) - epoch_us(captured_at)) / 1e6) > 3600)
         AS late_rows,
       CAST(max(floor((epoch_us(uploaded_at) - epoch_us(captured_at)) / 1e6)) AS BIGINT)
         AS max_lag_seconds
FROM course_snapshots GROUP BY 1
"""

# Days without any snapshot inside each course's captured range.
MISSING_SNAPSHOT_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT course_id, {_UTC_DATE} AS day FROM course_snapshots),
r AS (SELECT course_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY course_id),
c AS (SELECT course_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day
      FROM r WHERE hi - lo > 1)
SELECT course_id, day AS missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.course_id = c.course_id AND d.day = c.day)
"""

# Snapshot course ids without a dimension row.
ORPHAN_SNAPSHOTS_SQL = """
SELECT course_id, count(*) AS rows FROM course_snapshots
WHERE course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
GROUP BY course_id
"""

_DAILY_SALES_SQL = f"""
SELECT course_id, captured_date, price, sold_num,
       CAST(price * sold_num AS DECIMAL(21,2)) AS revenue FROM (
  SELECT *, {_UTC_DATE} AS captured_date,
         row_number() OVER (PARTITION BY course_id, {_UTC_DATE}
                            ORDER BY sold_num DESC NULLS LAST, captured_at DESC, id DESC) AS rn
  FROM course_snapshots WHERE price < 999999) WHERE rn = 1
"""

# Daily rows with course attributes.
SNAPSHOTS_WITH_COURSE_SQL = f"""
SELECT d.*, c.title, c.category, c.owner_name, c.publish_time
FROM ({_DAILY_SALES_SQL}) d JOIN courses c ON c.id = d.course_id
"""

# Priced course rows and revenue per category and day.
CATEGORY_DAILY_REVENUE_SQL = f"""
SELECT category, captured_date, count(*) AS courses,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM ({SNAPSHOTS_WITH_COURSE_SQL}) GROUP BY category, captured_date
"""

# Ten courses per category with the most units gained.
TOP_COURSES_BY_UNITS_SQL = f"""
WITH t AS (SELECT course_id, sold_num - lag(sold_num) OVER (PARTITION BY course_id
                                                           ORDER BY captured_date) AS ds
           FROM ({_DAILY_SALES_SQL})),
g AS (SELECT course_id, CAST(sum(CASE WHEN ds > 0 THEN ds ELSE 0 END) AS BIGINT) AS units_gained
      FROM t GROUP BY course_id),
r AS (SELECT c.category, g.course_id, g.units_gained,
             row_number() OVER (PARTITION BY c.category ORDER BY g.units_gained DESC,
                                g.course_id) AS rank
      FROM g JOIN courses c ON c.id = g.course_id)
SELECT category, CAST(rank AS INTEGER) AS rank, course_id, units_gained FROM r WHERE rank <= 10
"""

# Published courses without a snapshot in the week before the as-of day.
STALE_COURSES_SQL = f"""
WITH l AS (SELECT course_id, max(captured_at) AS last_captured_at FROM course_snapshots
           GROUP BY course_id)
SELECT c.id, l.last_captured_at FROM courses c LEFT JOIN l ON l.course_id = c.id
WHERE upper(trim(c.status)) = 'PUBLISHED'
  AND (l.last_captured_at IS NULL
       OR CAST(timezone('UTC', l.last_captured_at) AS DATE) < DATE '{DEFAULT_TODAY}' - 7)
"""

# Distinct articles per tag.
ARTICLE_TAG_COUNTS_SQL = """
SELECT tag, count(DISTINCT id) AS articles FROM (
  SELECT id, unnest(string_split(tags, ',')) AS tag FROM articles WHERE tags IS NOT NULL)
WHERE tag <> '' GROUP BY tag
"""

# Repeated or NULL keys of the upsert batch.
PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS occurrences FROM course_updates GROUP BY id
HAVING id IS NULL OR count(*) > 1
"""

# Broken declared rules per upsert row.
CONFORM_COURSES_SQL = """
SELECT seq, id, list_filter([
  CASE WHEN id IS NULL THEN 'id_null' END,
  CASE WHEN length(id) > 50 THEN 'id_too_long' END,
  CASE WHEN length(category) > 100 THEN 'category_too_long' END,
  CASE WHEN length(uniquename) > 255 THEN 'uniquename_too_long' END,
  CASE WHEN length(title) > 500 THEN 'title_too_long' END,
  CASE WHEN length(status) > 50 THEN 'status_too_long' END,
  CASE WHEN length(link) > 500 THEN 'link_too_long' END,
  CASE WHEN length(owner_name) > 255 THEN 'owner_name_too_long' END,
  CASE WHEN length(cover_image) > 1000 THEN 'cover_image_too_long' END], lambda x: x IS NOT NULL)
  AS failed
FROM course_updates
"""

_COURSE_COLUMNS = ", ".join(COURSES.columns)

# The course dimension after the upsert batch.
UPSERT_COURSES_SQL = f"""
WITH w AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
             FROM course_updates WHERE id IS NOT NULL) WHERE rn = 1)
SELECT {_COURSE_COLUMNS} FROM courses WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT {_COURSE_COLUMNS} FROM w
"""


# Columns that a partial course load carries.
PARTIAL_COLUMNS = ["id", "category", "title", "link", "price", "sold_num"]

# The dimension after a partial load, without uploaded_at: omitted counters are 0, other omitted columns NULL.
LOAD_PARTIAL_COURSES_SQL = """
WITH ok AS (SELECT * FROM course_updates
            WHERE length(id) <= 50 AND coalesce(length(category) <= 100, true)
              AND coalesce(length(title) <= 500, true) AND coalesce(length(link) <= 500, true)),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT * EXCLUDE (uploaded_at) FROM courses WHERE id NOT IN (SELECT id FROM w)
UNION ALL BY NAME
SELECT id, category, title, link, price, sold_num, 0 AS num_rating, 0 AS bookmark_count FROM w
"""


def _as_text_sql(column: str, data_type) -> str:
    if data_type.simpleString() == "timestamp":
        return f"strftime(timezone('UTC', {column}), '%Y-%m-%d %H:%M:%S')"
    return f"CAST({column} AS VARCHAR)"


_CHANGED = [f for f in COURSES.schema.fields if f.name not in ("id", "uploaded_at")]

# Columns the batch's last row per existing id changes, with old and new values as text.
COURSE_UPDATE_CHANGES_SQL = """
WITH w AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
             FROM course_updates WHERE id IS NOT NULL) WHERE rn = 1),
p AS (SELECT w.*, """ + ", ".join(f"c.{f.name} AS old_{f.name}" for f in _CHANGED) + """
      FROM w JOIN courses c ON c.id = w.id)
""" + "\nUNION ALL\n".join(
    f"SELECT id, '{f.name}' AS column_name, {_as_text_sql('old_' + f.name, f.dataType)} AS old_value, "
    f"{_as_text_sql(f.name, f.dataType)} AS new_value FROM p "
    f"WHERE old_{f.name} IS DISTINCT FROM {f.name}"
    for f in _CHANGED)


def latest_snapshot(spark: SparkSession, tables_dir: str,
                    day: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Each course's latest snapshot on ``day``, keeping every tied row."""
    load = tables(spark, tables_dir)
    return snap.latest_snapshot(load("course_snapshots"), day)


def latest_capture_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest capture time and snapshot count of each course."""
    load = tables(spark, tables_dir)
    return snap.latest_capture_per_course(load("course_snapshots"))


def dedup_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact without rerun copies: the lowest id of each capture stays."""
    load = tables(spark, tables_dir)
    return snap.dedup_snapshots(load("course_snapshots"))


def counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose cumulative count is below the previous non-NULL count."""
    load = tables(spark, tables_dir)
    return snap.counter_regressions(load("course_snapshots"))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change between consecutive priced snapshots of a course."""
    load = tables(spark, tables_dir)
    return snap.price_change_log(load("course_snapshots"))


def upload_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture day: snapshots, late uploads (over an hour) and the worst delay."""
    load = tables(spark, tables_dir)
    return snap.upload_lag_report(load("course_snapshots"))


def missing_snapshot_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside each course's captured range without any snapshot."""
    load = tables(spark, tables_dir)
    return snap.missing_snapshot_days(load("course_snapshots"))


def orphan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot course ids with no course row, with their snapshot counts."""
    load = tables(spark, tables_dir)
    return cat.orphan_snapshots(load("course_snapshots"), load("courses"))


def snapshots_with_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales rows with course attributes; unknown courses drop out."""
    load = tables(spark, tables_dir)
    return cat.snapshots_with_course(snap.daily_sales(load("course_snapshots")),
                                     load("courses"))


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced courses and total revenue per category and day."""
    load = tables(spark, tables_dir)
    return cat.category_daily_revenue(
        cat.snapshots_with_course(snap.daily_sales(load("course_snapshots")), load("courses")))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced course's share of its category's revenue per day: which courses carry a category."""
    load = tables(spark, tables_dir)
    return cat.category_revenue_share(
        cat.snapshots_with_course(snap.daily_sales(load("course_snapshots")), load("courses")))


def top_courses_by_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten courses per category that gained the most units."""
    load = tables(spark, tables_dir)
    trend = snap.sales_trend(snap.daily_sales(load("course_snapshots")))
    return cat.top_courses_by_units(trend, load("courses"), k)


def stale_courses(spark: SparkSession, tables_dir: str,
                  as_of_day: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Published courses not captured in the week before the as-of day."""
    load = tables(spark, tables_dir)
    return cat.stale_courses(load("courses"), load("course_snapshots"), as_of_day)


def article_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many articles carry each tag."""
    load = tables(spark, tables_dir)
    return cat.article_tag_counts(load("articles"))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or NULL ids of the upsert batch."""
    load = tables(spark, tables_dir)
    return cat.primary_key_violations(load("course_updates"))


def course_update_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns the upsert batch changes for each existing course."""
    load = tables(spark, tables_dir)
    return cat.column_changes(load("courses"), load("course_updates"))


def conform_courses(spark: SparkSession, tables_dir: str, store: Warehouse | None = None,
                    strict: bool = False) -> DataFrame:
    """Every upsert row with the names of the declared rules it breaks.

    With a ``store``, conforming rows replace its table ``conforming_courses``
    and the others ``rejected_courses``. With ``strict``, any row that breaks a
    rule raises ``NonConformingRows`` before anything is written.
    """
    updates = tables(spark, tables_dir)("course_updates")
    if strict:
        require_conforming(updates, COURSES)
    if store:
        good, bad = split_conforming(updates, COURSES)
        store.overwrite("conforming_courses", good)
        store.overwrite("rejected_courses", bad)
    return updates.select("seq", "id", rule_violations(COURSES).alias("failed"))


def upsert_courses(spark: SparkSession, tables_dir: str,
                   store: Warehouse | None = None) -> DataFrame:
    """Upsert the batch into the course dimension (staged), last row per id wins.

    The store's own dimension is updated; one that has none starts from ``courses``.
    Rows without an id are stored in ``rejected_course_updates``.
    """
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "upsert")
    seed_table(store, "courses", load("courses"))
    batch = load("course_updates")
    rejected = batch.filter(F.col("id").isNull())
    store.replace_load("rejected_course_updates", rejected, batch_name(batch, "seq"))
    merged = upsert_rows(store.read("courses"), batch, "id", ["seq"], COURSES.columns)
    store.overwrite("courses", merged)
    return store.read("courses")


def load_partial_courses(spark: SparkSession, tables_dir: str, store: Warehouse | None = None,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Upsert course rows that carry only ``PARTIAL_COLUMNS``; each replaces its whole target row.

    The batch is first inserted into a table that declares defaults, so that
    omitted counters become 0 and other omitted columns NULL. ``as_of`` stamps the
    loaded rows and defaults to now. Rows that break a rule on a carried column
    are stored in ``rejected_partial_courses`` with the rules' names.
    """
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "partial")
    seed_table(store, "courses", load("courses"))
    batch = load("course_updates").select("seq", *PARTIAL_COLUMNS)
    rules = replace(COURSES, max_lengths={c: n for c, n in COURSES.max_lengths.items() if c in PARTIAL_COLUMNS})
    checked = batch.withColumn("failed", rule_violations(rules))
    store.replace_load("rejected_partial_courses", checked.filter(F.size("failed") > 0), batch_name(batch, "seq"))
    winners = upsert_rows(None, checked.filter(F.size("failed") == 0), "id", ["seq"], PARTIAL_COLUMNS)
    store.drop("partial_courses")
    store.create_table(COURSES, "partial_courses")
    stamp = as_of or dt.datetime.now(dt.timezone.utc)
    store.insert_named("partial_courses", winners.withColumn("uploaded_at", F.lit(stamp).cast("timestamp")))
    store.overwrite("courses", upsert_rows(store.read("courses"), store.read("partial_courses"), "id", ["uploaded_at"],
                                           COURSES.columns))
    return store.read("courses")
