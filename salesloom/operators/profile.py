"""Table profiles: shape, per-column types and missing counts, numeric summaries.

Each profile is one aggregation pass per table (partial aggregation before
the shuffle) followed by an ``unpivot`` of the single result row. Exact
quartiles come from a distributed sort with dense ordinals, never from
gathering a column's values into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.columns import is_missing, nan_to_null
from salesloom.functions.ordinals import weighted_prefix


def table_shapes(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows`` (every row), ``columns``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(df.columns)).alias("columns"))
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count``, stacked with UNION ALL."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, present count (not NULL, not NaN), missing count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~is_missing(f.name, f.dataType)).alias(f"_p{i}")
             for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_p{i}").alias("present"))
        for i, f in enumerate(fields)]))
    return (one.select("_rows", stacked)
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                    "present", (F.col("_rows") - F.col("present")).alias("missing")))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]
                    ) -> dict[str, dict[float, float | None]]:
    """Quantiles by linear interpolation between order statistics (position p × (n − 1)).

    Present values are first counted per distinct value (a partial
    aggregation, so a value repeated across much of the table collapses
    before the shuffle); running totals of those counts, computed with
    distributed prefix sums, locate each wanted order statistic. Only the
    few values around each position come back to the driver.
    """
    values = reduce(DataFrame.unionByName, [
        df.select(F.lit(c).alias("c"), nan_to_null(c).alias("v")) for c in columns
    ]).filter(F.col("v").isNotNull())
    counted = values.groupBy("c", "v").agg(F.count(F.lit(1)).alias("w"))
    ranked = weighted_prefix(counted, [F.col("c"), F.col("v")], "w", "cum")
    totals = {r["c"]: r["n"] for r in counted.groupBy("c").agg(F.sum("w").alias("n")).collect()}
    offsets, running = {}, 0
    for c in sorted(totals):
        offsets[c] = running
        running += totals[c]
    wanted = set()
    for c, n in totals.items():
        for p in probs:
            lo = int(p * (n - 1))
            wanted.update({offsets[c] + lo, offsets[c] + min(lo + 1, n - 1)})
    # A 0-based global position k falls in the value whose range [cum - w, cum) holds it.
    hits = ranked.filter(F.exists(F.array(*[F.lit(k) for k in sorted(wanted)]),
                                  lambda k: (k >= F.col("cum") - F.col("w")) & (k < F.col("cum"))))
    spans = [(r["cum"] - r["w"], r["cum"], r["v"]) for r in hits.select("cum", "w", "v").collect()]

    def at(k: int) -> float:
        return next(v for lo, hi, v in spans if lo <= k < hi)

    out: dict[str, dict[float, float | None]] = {}
    for c in columns:
        n = totals.get(c, 0)
        out[c] = {}
        for p in probs:
            if n == 0:
                out[c][p] = None
                continue
            pos = p * (n - 1)
            lo = int(pos)
            hi = min(lo + 1, n - 1)
            a, b = at(offsets[c] + lo), at(offsets[c] + hi)
            out[c][p] = a + (b - a) * (pos - lo)
    return out


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max per column, NaN skipped."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    stats = df.agg(*aggs).first()
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n = stats[f"{c}__count"]
        std = stats[f"{c}__std"] if n >= 2 else None
        rows.append((c, n, stats[f"{c}__mean"], std, stats[f"{c}__min"], q[c][0.25],
                     q[c][0.5], q[c][0.75], stats[f"{c}__max"]))
    schema = T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
        *[T.StructField(n, T.DoubleType())
          for n in ("mean", "std", "min", "q1", "median", "q3", "max")]])
    return spark.createDataFrame(rows, schema)
