"""Physical plans: scans are pruned, no Python runs per row, top-1 is limited early."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from helpers import tables_dir
from salesloom.plans import catalog, facts


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
                                 facts.counter_regressions, facts.price_change_log,
                                 facts.category_daily_revenue, catalog.normalize_courses,
                                 catalog.explode_envelope])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_snapshot_pushes_day_filter(spark):
    plan = _plan(facts.latest_snapshot(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(captured_at), GreaterThanOrEqual(captured_at" in plan


@pytest.mark.parametrize("job", [facts.counter_regressions, facts.price_change_log])
def test_neighbours_are_found_in_one_pass_without_sorting_for_an_aggregate(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert "SortAggregate" not in plan and "Join" not in plan
