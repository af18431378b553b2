"""Values at a position of a column's order."""

from __future__ import annotations

from salesloom.functions.ordinals import value_at


def test_value_at_equals_the_sorted_column(spark):
    values = [5, -3, None, 5, 5, 10_000_000_000, 12, None, 7, 123_456, -3]
    known = sorted(v for v in values if v is not None)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [value_at(df, "v", i) for i in range(len(known))] == known
    assert value_at(df.limit(0), "v", 0) is None
