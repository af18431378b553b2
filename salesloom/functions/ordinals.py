"""Dense, ordered row numbers over a whole table without a single-task window.

A global ``row_number()`` moves every row into one partition. Instead the rows
are range-partitioned on the (total) order, sorted inside each partition and
checkpointed so that the layout is fixed even if executors are lost and tasks
rerun. Each row's place inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits); partition offsets come from a table with one row per
partition, which is tiny by construction and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.session import checkpoint_root


def _ranged(df: DataFrame, order_cols: list[Column], partitions: int | None) -> DataFrame:
    """Range partitions on the order; without a count, adaptive execution sizes them.

    Coalescing only merges neighbouring ranges, so partition order still
    follows the sort order.
    """
    if partitions:
        return df.repartitionByRange(partitions, *order_cols)
    return df.repartitionByRange(*order_cols)


def assign_ordinals(df: DataFrame, order_by: list[str | Column], out: str,
                    start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order_by``.

    ``order_by`` must be a total order (end it with a unique key); ties would
    be numbered arbitrarily. ``start`` is usually the table's current maximum
    id, passed as a number.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (_ranged(df, order_cols, partitions)
              .sortWithinPartitions(*order_cols)
              .checkpoint(eager=True))
    local = (ranged
             .withColumn("_ord_pid", F.spark_partition_id())
             .withColumn("_ord_local",
                         F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_ord_pid").cast("long"), 33)))
    counts = local.groupBy("_ord_pid").agg(F.count(F.lit(1)).alias("_ord_n"))
    running = Window.orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_ord_pid", F.coalesce(F.sum("_ord_n").over(running), F.lit(0)).alias("_ord_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_ord_pid")
            .withColumn(out, (start_col + F.col("_ord_offset") + F.col("_ord_local") + 1)
                        .cast("long"))
            .drop("_ord_pid", "_ord_local", "_ord_offset"))


def weighted_prefix(df: DataFrame, order_by: list[str | Column], weight: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running total of ``weight`` in ``order_by`` order, inclusive.

    Same layout as ``assign_ordinals``: range partitions, a checkpoint, and
    per-partition totals from a table with one row per partition. Rows with
    equal order keys must be distinct rows (for instance one row per value
    with its count), so that no key concentrates in one partition.
    """
    checkpoint_root(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (_ranged(df, order_cols, partitions)
              .sortWithinPartitions(*order_cols)
              .checkpoint(eager=True)
              .withColumn("_wp_pid", F.spark_partition_id())
              .withColumn("_wp_seq", F.monotonically_increasing_id()))
    totals = ranged.groupBy("_wp_pid").agg(F.sum(weight).alias("_wp_total"))
    before = Window.orderBy("_wp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_wp_pid",
                            F.coalesce(F.sum("_wp_total").over(before), F.lit(0))
                            .alias("_wp_offset"))
    within = Window.partitionBy("_wp_pid").orderBy("_wp_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), "_wp_pid")
            .withColumn(out, F.col("_wp_offset") + F.sum(weight).over(within))
            .drop("_wp_pid", "_wp_seq", "_wp_offset"))


def value_at(df: DataFrame, column: str, position: int) -> int | None:
    """The value at the 0-based ``position`` of a whole-number column in ascending order, without its NULLs.

    Each pass counts the values in up to a thousand equal ranges and goes on in
    the range that holds the position. Only these counts are collected, and no
    task holds the column's values.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) // 1000 + 1
        start = F.col(column) - F.pmod(F.col(column) - low, F.lit(width))
        ranges = df.filter(F.col(column).between(low, high)).groupBy(start.alias("start")).count().orderBy("start").collect()
        for low, rows in ranges:
            if position < rows:
                break
            position -= rows
        high = min(high, low + width - 1)
    return low
