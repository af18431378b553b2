"""History backfill: synthetic past snapshots whose counters never rise going back.

For every known course captured on ``today`` the latest snapshot of that day
is the anchor (ties go to the highest id). ``max_step`` counts the days back
to the later of ``floor`` and the publish date (an unknown publish date counts
as 1970-01-01). Step ``s`` draws a seeded decrement
``floor(u_s * (lo + (hi - lo) * s / max_step))``, so later (older) steps tend
to take larger decrements, and the running total of decrements is subtracted
from the anchor's count. A step is emitted while the running total stays
below the anchor count and the course has no real snapshot that day; real days
still use up their decrement. Draws depend only on (seed, course, step), so a
rerun, or a run on any partitioning, draws the same values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.functions.columns import seeded_uniform, utc_date


@dataclass(frozen=True)
class BackfillParams:
    today: dt.date
    floor: dt.date
    cap: int = 1000
    lo: int = 1
    hi: int = 10
    seed: int = 42


def anchors(snapshots: DataFrame, courses: DataFrame, today: dt.date) -> DataFrame:
    """Latest snapshot on ``today`` of each known course (highest id on ties)."""
    on_day = snapshots.filter(utc_date("captured_at") == F.lit(today))
    latest = on_day.groupBy("course_id").agg(
        F.max_by(F.struct("captured_at", "id", "price", "sold_num"),
                 F.struct("captured_at", "id")).alias("a"))
    known = courses.select(F.col("id").alias("course_id"), "publish_time")
    return latest.join(known, "course_id", "inner").select(
        "course_id", F.col("a.captured_at").alias("anchor_at"), F.col("a.price").alias("price"),
        F.col("a.sold_num").alias("anchor_sold"), "publish_time")


def decrements(anchor_rows: DataFrame, p: BackfillParams) -> DataFrame:
    """One row per anchored course and step 1..min(max_step, cap), before filtering."""
    start = F.greatest(F.lit(p.floor),
                       F.coalesce(utc_date("publish_time"), F.lit(dt.date(1970, 1, 1))))
    eligible = (anchor_rows
                .withColumn("max_step", F.datediff(F.lit(p.today), start))
                .filter((F.col("max_step") > 1) & F.col("anchor_sold").isNotNull()
                        & (F.col("anchor_sold") != 0)))
    steps = eligible.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.least(F.col("max_step"), F.lit(p.cap)))))
    u = seeded_uniform(p.seed, F.col("course_id"), F.col("step"))
    bound = F.lit(p.lo) + F.lit(p.hi - p.lo) * F.col("step") / F.col("max_step")
    running = Window.partitionBy("course_id").orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (steps.withColumn("u", u)
            .withColumn("decrement", F.floor(F.col("u") * bound).cast("int"))
            .withColumn("total", F.sum("decrement").over(running).cast("bigint"))
            .withColumn("day", F.date_sub(F.lit(p.today), F.col("step"))))


def backfill_rows(snapshots: DataFrame, courses: DataFrame, p: BackfillParams) -> DataFrame:
    """Generated snapshots (without ids) for missing past days."""
    drawn = decrements(anchors(snapshots, courses, p.today), p)
    existing = snapshots.select("course_id", utc_date("captured_at").alias("day")).distinct()
    kept = (drawn.filter(F.col("total") < F.col("anchor_sold"))
            .join(existing, ["course_id", "day"], "left_anti"))
    return kept.select(
        "course_id",
        (F.col("anchor_at") - F.make_dt_interval(F.col("step"))).alias("captured_at"),
        "price",
        (F.col("anchor_sold") - F.col("total")).cast("int").alias("sold_num"))
