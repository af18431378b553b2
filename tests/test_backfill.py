"""History backfill against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from decimal import Decimal

from salesloom.operators import backfill as bf
from salesloom.schemas import COURSES, SNAPSHOTS

TODAY = dt.date(2024, 12, 31)
PARAMS = bf.BackfillParams(today=TODAY, floor=dt.date(2024, 12, 1), cap=1000, lo=1, hi=10,
                           seed=7)


def _at(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def brute_force(snapshots, courses, p):
    """Backfilled (course, day, sold_num) computed row by row."""
    publish = {c[0]: c[1] for c in courses}
    anchors = {}
    for sid, cid, price, sold, at in snapshots:
        if at.date() == p.today and cid in publish:
            best = anchors.get(cid)
            if best is None or (at, sid) > (best[3], best[0]):
                anchors[cid] = (sid, price, sold, at)
    existing = {(s[1], s[4].date()) for s in snapshots}
    out = set()
    for cid, (_, price, sold, at) in anchors.items():
        pub = publish[cid].date() if publish[cid] else dt.date(1970, 1, 1)
        max_step = (p.today - max(p.floor, pub)).days
        if max_step <= 1 or not sold:
            continue
        total = 0
        for s in range(1, min(max_step, p.cap) + 1):
            u = int(hashlib.md5(f"{p.seed}:{cid}:{s}".encode()).hexdigest()[:8], 16) / 2 ** 32
            total += math.floor(u * (p.lo + (p.hi - p.lo) * s / max_step))
            day = p.today - dt.timedelta(days=s)
            if total < sold and (cid, day) not in existing:
                out.add((cid, day, sold - total, price))
    return out


def test_backfill_matches_brute_force(spark):
    # Made-up courses: long history, publish inside the window, unknown publish
    # date, a NULL and a zero anchor count, one course not in the dimension,
    # one course without a capture today, and tied anchors.
    snaps = [
        (1, "a", Decimal("10.00"), 400, _at(TODAY, 3)),
        (2, "a", Decimal("11.00"), 420, _at(TODAY, 15)),
        (3, "a", Decimal("11.00"), 300, _at(TODAY - dt.timedelta(days=3), 3)),
        (4, "b", Decimal("20.00"), 15, _at(TODAY, 3)),
        (5, "c", Decimal("30.00"), 50, _at(TODAY, 3)),
        (6, "d", Decimal("40.00"), None, _at(TODAY, 3)),
        (7, "e", Decimal("50.00"), 0, _at(TODAY, 3)),
        (8, "f", Decimal("60.00"), 90, _at(TODAY, 3)),
        (9, "g", Decimal("70.00"), 90, _at(TODAY - dt.timedelta(days=1), 3)),
        (10, "h", Decimal("80.00"), 70, _at(TODAY, 3)),
        (11, "h", Decimal("81.00"), 75, _at(TODAY, 3)),
    ]
    courses = [("a", None), ("b", _at(TODAY - dt.timedelta(days=5), 0)), ("c", None),
               ("d", None), ("e", None), ("g", None),
               ("h", _at(TODAY - dt.timedelta(days=1), 0))]
    fact = spark.createDataFrame([s + (_at(TODAY, 20),) for s in snaps], SNAPSHOTS.schema)
    dim_rows = [tuple([cid] + [None] * 15 + [pub] + [None, _at(TODAY, 20)])
                for cid, pub in courses]
    dim = spark.createDataFrame(dim_rows, COURSES.schema)
    got = {(r.course_id, r.captured_at.date(), r.sold_num, r.price)
           for r in bf.backfill_rows(fact, dim, PARAMS).collect()}
    want = brute_force(snaps, courses, PARAMS)
    assert got == want
    assert any(cid == "a" for cid, *_ in got)
    times = {(r.course_id, r.captured_at.hour) for r in bf.backfill_rows(fact, dim, PARAMS)
             .collect()}
    assert ("a", 15) in times


def test_second_run_adds_nothing(spark):
    snaps = [(1, "a", Decimal("10.00"), 500, _at(TODAY, 3), _at(TODAY, 4))]
    fact = spark.createDataFrame(snaps, SNAPSHOTS.schema)
    dim = spark.createDataFrame([tuple(["a"] + [None] * 17 + [_at(TODAY, 4)])], COURSES.schema)
    first = bf.backfill_rows(fact, dim, PARAMS)
    rows = first.collect()
    assert rows
    added = spark.createDataFrame(
        [(100 + i, r.course_id, r.price, r.sold_num, r.captured_at, _at(TODAY, 5))
         for i, r in enumerate(rows)], SNAPSHOTS.schema)
    assert bf.backfill_rows(fact.unionByName(added), dim, PARAMS).count() == 0
    counts = sorted((r.captured_at, r.sold_num) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(counts, counts[1:]))
