"""Table maintenance jobs: sync under declared schemas, day partitions, table info."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.columns import utc_date
from salesloom.plans.common import tables
from salesloom.schemas import ARTICLES, COURSES, SNAPSHOTS, TableSpec
from salesloom.sinks.tables import Warehouse, union_all, with_new_ids, current_max_id

log = logging.getLogger(__name__)

SYNC_ORDER = (COURSES, ARTICLES, SNAPSHOTS)

# Rows per copied table equal the source counts.
SYNC_TABLES_SQL = """
SELECT 'courses' AS table_name, count(*) AS rows FROM courses
UNION ALL SELECT 'articles', count(*) FROM articles
UNION ALL SELECT 'course_snapshots', count(*) FROM course_snapshots
"""

# The fact with its UTC capture day.
PARTITION_SNAPSHOTS_BY_DAY_SQL = """
SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS captured_date FROM course_snapshots
"""


class SyncFailed(RuntimeError):
    """A table of the sync list could not be copied; later tables were skipped."""


def conformed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` cast to the spec's declared column types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def with_capture_day(df: DataFrame) -> DataFrame:
    return df.withColumn("captured_date", utc_date("captured_at"))


def sync_into(store: Warehouse, sources: dict[str, DataFrame],
              specs: tuple[TableSpec, ...] = SYNC_ORDER) -> DataFrame:
    """Replace each configured table with its source, in order; stop at the first failure.

    Each copy is cast to its declared schema and staged before it replaces the
    old table; the fact copy is partitioned by its UTC capture day.
    """
    spark = store.spark
    done: list[tuple[str, int]] = []
    for spec in specs:
        try:
            rows = conformed(sources[spec.name], spec)
            if spec.partition_by:
                rows = with_capture_day(rows)
            n = store.overwrite(spec.name, rows, spec.partition_by)
        except Exception as exc:
            raise SyncFailed(f"sync stopped at {spec.name}; copied {done}") from exc
        log.info("synced %s: %d rows", spec.name, n)
        done.append((spec.name, n))
    return spark.createDataFrame(done, "table_name string, rows bigint")


def sync_tables(spark: SparkSession, tables_dir: str,
                store: Warehouse | None = None) -> DataFrame:
    """Copy courses, articles and the fact to the analytics store, in that order."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "analytics")
    return sync_into(store, {spec.name: load(spec.name) for spec in SYNC_ORDER})


def partition_by_day(store: Warehouse, snapshots: DataFrame,
                     table: str = "course_snapshots") -> DataFrame:
    """Store the fact partitioned by UTC capture day and read it back."""
    store.overwrite(table, with_capture_day(conformed(snapshots, SNAPSHOTS)), ("captured_date",))
    return store.read(table)


def partition_snapshots_by_day(spark: SparkSession, tables_dir: str,
                               store: Warehouse | None = None) -> DataFrame:
    """The fact stored with one partition per UTC capture day, read back."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "partitioned")
    return partition_by_day(store, load("course_snapshots"))


def table_info_of(store: Warehouse, names: list[str]) -> DataFrame:
    """Per (table, column): row count, position, name, type, stored size and last change."""
    spark = store.spark
    stats = union_all([
        store.read(name).select(F.col("_metadata.file_path").alias("f"),
                                F.col("_metadata.file_size").alias("s"),
                                F.col("_metadata.file_modification_time").alias("m"))
        .groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"),
                          F.max("m").alias("m"))
        .agg(F.sum("n").alias("row_count"), F.sum("s").alias("size_bytes"),
             F.max("m").alias("modified_at"))
        .select(F.lit(name).alias("table_name"), "row_count", "size_bytes", "modified_at")
        for name in names])
    columns = spark.createDataFrame(
        [(name, pos, col, typ) for name in names for pos, col, typ in store.table_columns(name)],
        T.StructType([T.StructField("table_name", T.StringType()),
                      T.StructField("position", T.IntegerType()),
                      T.StructField("column_name", T.StringType()),
                      T.StructField("data_type", T.StringType())]))
    return columns.join(stats, "table_name").select(
        "table_name", "position", "column_name", "data_type",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"), "modified_at")


def table_info(spark: SparkSession, tables_dir: str,
               store: Warehouse | None = None) -> DataFrame:
    """Store the three catalogue tables under their names and describe them."""
    load = tables(spark, tables_dir)
    store = store or Warehouse.fresh(spark, "info")
    for spec in SYNC_ORDER:
        store.overwrite(spec.name, conformed(load(spec.name), spec))
    return table_info_of(store, [spec.name for spec in SYNC_ORDER])


def append_with_ids(store: Warehouse, table: str, batch: DataFrame,
                    order_by: list[str]) -> DataFrame:
    """Append ``batch`` to ``table`` (created if absent) with ids after its maximum.

    Ids follow ``order_by``; no deduplication, so the same batch appended
    twice lands twice with the later copy numbered higher. Returns the
    appended rows.
    """
    start = current_max_id(store.read(table)) if store.exists(table) else 0
    numbered = with_new_ids(batch, start, order_by)
    out = conformed(numbered, SNAPSHOTS)
    if not store.exists(table):
        store.create_table(SNAPSHOTS, table)
    partitioned = store.read(table).columns != SNAPSHOTS.columns
    if partitioned:
        out = with_capture_day(out)
    out.write.insertInto(store.qualified(table))
    return store.read(table).filter(F.col("id") > start).select(*SNAPSHOTS.columns)
