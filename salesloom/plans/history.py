"""History backfill jobs over the snapshot fact and the course dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.columns import utc_date
from salesloom.operators import backfill as bf
from salesloom.plans.common import DEFAULT_AS_OF, DEFAULT_TODAY, tables
from salesloom.sinks.tables import Warehouse, current_max_id, with_new_ids

# Parameters of the backfill over the given span: today is the last capture day
# and the floor lies inside the span.
DEFAULT_PARAMS = bf.BackfillParams(today=DEFAULT_TODAY, floor=dt.date(2024, 10, 1),
                                   cap=1000, lo=1, hi=10, seed=42)

_DRAWS_SQL = f"""
WITH a0 AS (
  SELECT course_id, arg_max(struct_pack(captured_at, id, price, sold_num),
                            struct_pack(captured_at, id)) AS a
  FROM course_snapshots
  WHERE CAST(timezone('UTC', captured_at) AS DATE) = DATE '{DEFAULT_PARAMS.today}'
  GROUP BY course_id),
a AS (
  SELECT a0.course_id, a.captured_at AS anchor_at, a.price, a.sold_num AS anchor_sold,
         date_diff('day', greatest(DATE '{DEFAULT_PARAMS.floor}',
                   coalesce(CAST(timezone('UTC', c.publish_time) AS DATE), DATE '1970-01-01')),
                   DATE '{DEFAULT_PARAMS.today}') AS max_step
  FROM a0 JOIN courses c ON c.id = a0.course_id),
s AS (
  SELECT *, unnest(generate_series(1, least(max_step, {DEFAULT_PARAMS.cap}))) AS step
  FROM a WHERE max_step > 1 AND anchor_sold IS NOT NULL AND anchor_sold <> 0),
u AS (
  SELECT *, CAST(('0x' || substr(md5('{DEFAULT_PARAMS.seed}:' || course_id || ':' || step), 1, 8))
                 AS BIGINT) / 4294967296.0 AS u
  FROM s),
d AS (
  SELECT *, CAST(floor(u * ({DEFAULT_PARAMS.lo} + {DEFAULT_PARAMS.hi - DEFAULT_PARAMS.lo} * step / max_step)) AS INTEGER)
         AS decrement
  FROM u),
t AS (
  SELECT *, sum(decrement) OVER (PARTITION BY course_id ORDER BY step) AS total,
         DATE '{DEFAULT_PARAMS.today}' - CAST(step AS INTEGER) AS day
  FROM d)
"""

# Draws per anchored course and step.
BACKFILL_DECREMENTS_SQL = _DRAWS_SQL + """
SELECT course_id, CAST(step AS INTEGER) AS step, CAST(max_step AS INTEGER) AS max_step, u,
       decrement, CAST(total AS BIGINT) AS total, day
FROM t
"""


def backfill_decrements(spark: SparkSession, tables_dir: str,
                        params: bf.BackfillParams = DEFAULT_PARAMS) -> DataFrame:
    """Seeded per-step decrements and their running totals for every anchored course."""
    load = tables(spark, tables_dir)
    drawn = bf.decrements(bf.anchors(load("course_snapshots"), load("courses"), params.today),
                          params)
    return drawn.select("course_id", F.col("step").cast("int"), F.col("max_step").cast("int"),
                        "u", "decrement", "total", "day")


def backfill_into(store: Warehouse, snapshots: DataFrame, courses: DataFrame,
                  params: bf.BackfillParams, as_of: dt.datetime,
                  table: str = "course_snapshots") -> DataFrame:
    """Append backfilled rows to ``table`` with ids after the fact's maximum.

    ``snapshots`` is the whole current fact; the generated rows are returned.
    """
    rows = bf.backfill_rows(snapshots, courses, params)
    start = current_max_id(snapshots)
    numbered = with_new_ids(rows, start, ["course_id", "captured_at"])
    out = numbered.select("id", "course_id", "price", "sold_num", "captured_at",
                          F.lit(as_of).cast("timestamp").alias("uploaded_at"),
                          utc_date("captured_at").alias("captured_date"))
    store.append(table, out, partition_by=("captured_date",))
    return out.drop("captured_date")


def backfill_history(spark: SparkSession, tables_dir: str,
                     params: bf.BackfillParams = DEFAULT_PARAMS,
                     as_of: dt.datetime = DEFAULT_AS_OF,
                     store: Warehouse | None = None) -> DataFrame:
    """Fill missing past days of the fact for courses captured today; return the new rows."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "backfill")
    fact = load("course_snapshots")
    if store.exists("course_snapshots"):  # days that an earlier run has filled are no longer missing
        fact = fact.unionByName(store.read("course_snapshots").select(fact.columns))
    appended = backfill_into(store, fact, load("courses"), params, as_of)
    written = store.read("course_snapshots")
    return written.join(appended.select("id"), "id", "left_semi").select(
        "course_id", "captured_at", "price", "sold_num", "id", "uploaded_at")


# Generated rows with their ids, stamped with the default run time.
BACKFILL_HISTORY_SQL = _DRAWS_SQL + f""",
e AS (SELECT DISTINCT course_id, CAST(timezone('UTC', captured_at) AS DATE) AS day
      FROM course_snapshots),
k AS (SELECT t.*, anchor_at - to_days(CAST(step AS INTEGER)) AS captured_at FROM t
      WHERE total < anchor_sold
        AND NOT EXISTS (SELECT 1 FROM e WHERE e.course_id = t.course_id AND e.day = t.day))
SELECT course_id, captured_at, price, CAST(anchor_sold - total AS INTEGER) AS sold_num,
       (SELECT max(id) FROM course_snapshots)
         + row_number() OVER (ORDER BY course_id, captured_at) AS id,
       TIMESTAMPTZ '{DEFAULT_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}+00' AS uploaded_at
FROM k
"""
