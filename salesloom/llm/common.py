"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesloom.session import work_path

# Sub-groups that one group's rows are spread over before they are numbered.
GROUP_PARTS = 1024
# Bytes of text that are handed to a Python worker at once.
BATCH_BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Bound what a Python worker gets at once by bytes: by rows alone, long texts would fill its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared work folder and read it back.

    This ends the lineage on storage that outlives executors, and gives the
    optimiser a known size to plan later joins with.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_in_groups(df: DataFrame, group: Sequence[str], order_by: Sequence[str],
                     out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... without gaps within each group of non-null ``group`` columns.

    Rows of a group are dealt over ``GROUP_PARTS`` parts by a hash of the order
    columns; each part is numbered by itself and starts where the parts before
    it end. So no task needs a whole group, however large one is. The numbers
    follow the parts first and ``order_by`` inside a part. ``df`` is read
    twice and must give the same rows each time.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(GROUP_PARTS)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parted.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*group, "_part",
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*group, "_part").orderBy(*order_by)
    return (parted.withColumn("_row", F.row_number().over(inside) - 1)
            .join(starts, [*group, "_part"])
            .withColumn(out, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_part", "_row", "_start"))


def linked_classes(links: DataFrame) -> DataFrame:
    """Connected classes of the undirected ``links`` (a, b): (node, class), class = smallest node.

    Every round gives each node the smallest class among its neighbours, then
    follows that class one step further, so that the path to the smallest node
    is halved. Rounds end when no class changes. Nulls are not allowed.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a"))
                 .where("a <> b").distinct(), "links")
    classes = saved(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("class")), "classes")
    while True:
        near = (both.join(classes, both.b == classes.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near")))
        lower = (classes.join(near, "node")
                 .select("node", F.col("class").alias("was"), F.least("class", "near").alias("to")))
        jump = classes.select(F.col("node").alias("to"), F.col("class").alias("beyond"))
        moved = saved(lower.join(jump, "to", "left")
                      .select("node", "was", F.least("to", "beyond").alias("class")), "classes")
        classes = moved.select("node", "class")
        if moved.where("class <> was").isEmpty():
            return classes


def text_or_empty(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
