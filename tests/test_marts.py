"""Daily, trend and summary marts: hand-worked rows and the SQL statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from helpers import tables_dir
from salesloom.operators import snapshots as snap
from salesloom.schemas import SNAPSHOTS

AS_OF = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)


def _ts(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, 0, tzinfo=dt.timezone.utc)


# Snapshots made up for the test: ties on count, sentinel and NULL prices, NULL counts,
# a date gap and a falling count.
HAND_ROWS = [
    (1, "A", Decimal("100"), 10, _ts(1, 3)), (2, "A", Decimal("100"), 12, _ts(1, 15)),
    (3, "A", Decimal("100"), 15, _ts(2, 3)), (4, "A", Decimal("100"), 14, _ts(2, 15)),
    (5, "A", Decimal("100"), 13, _ts(4, 3)), (6, "A", Decimal("90"), 13, _ts(4, 15)),
    (7, "A", Decimal("80"), 13, _ts(4, 15)), (8, "B", Decimal("999999"), 9, _ts(1, 15)),
    (9, "B", Decimal("50"), 4, _ts(1, 3)), (10, "B", None, 6, _ts(2, 3)),
    (11, "B", Decimal("50"), None, _ts(3, 3)), (12, "B", Decimal("50"), None, _ts(4, 15)),
    (13, "B", Decimal("50"), 8, _ts(4, 3)),
]


@pytest.fixture()
def hand(spark):
    rows = [r + (_ts(10, 0),) for r in HAND_ROWS]
    return spark.createDataFrame(rows, SNAPSHOTS.schema)


def test_daily_snapshot_winners(spark, hand):
    got = {(r.course_id, r.captured_date.day): (r.price, r.sold_num)
           for r in snap.daily_snapshot(hand).collect()}
    assert got == {("A", 1): (Decimal("100.00"), 12), ("A", 2): (Decimal("100.00"), 15),
                   ("A", 4): (Decimal("80.00"), 13), ("B", 1): (Decimal("999999.00"), 9),
                   ("B", 2): (None, 6), ("B", 3): (Decimal("50.00"), None),
                   ("B", 4): (Decimal("50.00"), 8)}


def test_trend_and_summary(spark, hand):
    trend = snap.sales_trend(snap.daily_sales(hand))
    got = {(r.course_id, r.captured_date.day): (r.revenue, r.daily_sales,
                                                 round(r.revenue_7day_avg, 9))
           for r in trend.collect()}
    assert got == {("A", 1): (Decimal("1200.00"), None, 1200.0),
                   ("A", 2): (Decimal("1500.00"), 3, 1350.0),
                   ("A", 4): (Decimal("1040.00"), -2, round(3740 / 3, 9)),
                   ("B", 1): (Decimal("200.00"), None, 200.0),
                   ("B", 3): (None, None, 200.0),
                   ("B", 4): (Decimal("400.00"), None, 300.0)}
    summary = {r.captured_date.day: (r.active_courses, r.total_revenue,
                                     r.avg_revenue_per_course, r.total_daily_sales)
               for r in snap.daily_summary(trend, AS_OF).collect()}
    assert summary == {4: (2, Decimal("1440.00"), 720.0, 0), 3: (1, None, None, 0),
                       2: (1, Decimal("1500.00"), 1500.0, 3),
                       1: (2, Decimal("1400.00"), 700.0, 0)}


def test_daily_rows_unique_and_partitioning_independent(spark):
    fact = spark.read.parquet(f"{tables_dir('sf0.001')}/course_snapshots.parquet")
    daily = snap.daily_sales(fact)
    assert daily.count() == daily.select("course_id", "captured_date").distinct().count()
    again = snap.daily_sales(fact.repartition(7, "id"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, again.collect()))


def test_deltas_add_up_without_nulls(spark):
    fact = spark.read.parquet(f"{tables_dir('sf0.001')}/course_snapshots.parquet") \
        .filter("sold_num IS NOT NULL")
    trend = snap.sales_trend(snap.daily_sales(fact)).collect()
    by_course: dict[str, list] = {}
    for r in sorted(trend, key=lambda r: (r.course_id, r.captured_date)):
        by_course.setdefault(r.course_id, []).append(r)
    for rows in by_course.values():
        total = sum(r.daily_sales for r in rows[1:])
        assert total == rows[-1].sold_num - rows[0].sold_num


def test_weekly_units_use_calendar_days(spark, hand):
    trend = snap.sales_trend(snap.daily_sales(hand))
    got = {(r.course_id, r.captured_date.day): r.units_7d
           for r in snap.weekly_units_gained(trend).collect()}
    assert got[("A", 1)] == 0 and got[("A", 2)] == 3 and got[("A", 4)] == 3
    short = {(r.course_id, r.captured_date.day): r.units_7d
             for r in snap.weekly_units_gained(trend, days=2).collect()}
    assert short[("A", 4)] == 0


def test_daily_winner_with_a_hot_course_day(spark):
    # Made-up fact for the test: one course-day holds a third of the rows,
    # many of them exact copies, next to ordinary courses.
    import random
    rnd = random.Random(5)
    rows, next_id = [], 1
    for _ in range(1500):
        sold = rnd.choice([None, 10, 11, 12, 12])
        rows.append((next_id, "hot", Decimal("100"), sold, _ts(5, rnd.choice([3, 15]))))
        next_id += 1
    for c in range(300):
        for _ in range(10):
            rows.append((next_id, f"c{c}", Decimal(rnd.choice(["50", "999999"])),
                         rnd.randint(0, 20), _ts(rnd.randint(1, 9), rnd.choice([3, 15]))))
            next_id += 1
    df = spark.createDataFrame([r + (_ts(10, 0),) for r in rows], SNAPSHOTS.schema).repartition(8)
    best = {}
    for sid, cid, price, sold, at in rows:
        key = (cid, at.date())
        rank = (sold is not None, sold if sold is not None else 0, at, sid)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, price, sold)
    want = {k: (v[1], v[2]) for k, v in best.items()}
    got = {(r.course_id, r.captured_date): (r.price, r.sold_num)
           for r in snap.daily_snapshot(df).collect()}
    assert got == want
