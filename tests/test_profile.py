"""Profiles: exact quartiles when values repeat heavily, and column counts."""

from __future__ import annotations

import numpy as np

from salesloom.operators.profile import column_profile, describe_numeric


def test_quartiles_with_a_dominant_value(spark):
    # Made-up column for the test: one value fills about a third of the rows,
    # with NaN and NULL mixed in.
    rng = np.random.default_rng(7)
    values = [20.0] * 3000 + [float(v) for v in rng.normal(50, 15, 6000).round(1)] \
        + [float("nan")] * 50
    rows = [(v,) for v in values] + [(None,)] * 40
    df = spark.createDataFrame(rows, "x double").repartition(6)
    got = describe_numeric(df, ["x"]).first()
    present = np.array([v for v in values if not np.isnan(v)])
    assert got["count"] == len(present)
    assert abs(got["mean"] - present.mean()) < 1e-9
    assert abs(got["std"] - present.std(ddof=1)) < 1e-9
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert abs(got[name] - np.quantile(present, q)) < 1e-9, name
    assert got["min"] == present.min() and got["max"] == present.max()


def test_single_value_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (None, None)], "a double, b double")
    rows = {r["column_name"]: r for r in describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["std"] is None and rows["a"]["median"] == 5.0
    assert rows["b"]["count"] == 0 and rows["b"]["median"] is None
    prof = {r.column_name: (r.present, r.missing) for r in column_profile(df, "t").collect()}
    assert prof == {"a": (1, 1), "b": (0, 2)}
