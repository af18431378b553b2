"""Stored tables in a Spark catalog namespace.

Plain Parquet has no transactions, so a replacement is *staged*: the new rows
are written to a staging table first, and only after that write succeeds is
the old table dropped and the staging table renamed into place. A failure
while computing the new rows therefore leaves the old contents readable. The
swap assumes one writer per table and is not atomic.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.ordinals import assign_ordinals
from salesloom.schemas import TableSpec
from salesloom.session import stored, work_path

log = logging.getLogger(__name__)


class WriteRefused(RuntimeError):
    """A guarded write found its target present or non-empty."""


class Warehouse:
    """Named tables and views inside one catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{clause}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> "Warehouse":
        """A new namespace stored under the session's shared checkpoint folder."""
        token = uuid.uuid4().hex[:10]
        return cls(spark, f"{label}_{token}", work_path(spark, label))

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def view_name(self, view: str) -> str:
        return f"{self.namespace}__{view}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def create_table(self, spec: TableSpec, name: str | None = None,
                     if_not_exists: bool = True) -> None:
        """Create an empty typed table with the spec's defaults; strict mode fails when it exists."""
        target = self.qualified(name or spec.name)
        clause = "IF NOT EXISTS " if if_not_exists else ""
        parts = ""
        if spec.partition_by:
            extra = [c for c in spec.partition_by if c not in spec.columns]
            ddl = spec.ddl(defaults=True) + "".join(f", `{c}` date" for c in extra)
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")"
        else:
            ddl = spec.ddl(defaults=True)
        self.spark.sql(f"CREATE TABLE {clause}{target} ({ddl}) USING parquet{parts}")

    def drop(self, table: str) -> None:
        """Drop a table; only its absence is tolerated."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def overwrite(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Replace ``table`` with ``df``'s rows, staged first; returns the row count.

        The count is observed while the staging table is written, so reporting
        it costs no second scan.
        """
        staging = f"{table}__staging_{uuid.uuid4().hex[:8]}"
        counted, seen = _counting(df)
        writer = _balanced(counted, partition_by).write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(staging))
        self.drop(table)
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(table)}")
        if partition_by:
            # The rename moves the files; partition locations are found again.
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RECOVER PARTITIONS")
        rows = observed_rows(seen)
        log.info("replaced %s with %d rows", self.qualified(table), rows)
        return rows

    def append(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Append rows without deduplication, creating the table if absent.

        Returns the number of rows appended (observed during the write).
        """
        counted, seen = _counting(df)
        writer = _balanced(counted, partition_by).write.mode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))
        return observed_rows(seen)

    def compact(self, table: str, partition: str, file_rows: int = 1_000_000) -> int:
        """Merge the files of each day that has more than its rows need; returns how many days were merged.

        ``partition`` is the date column that the table is partitioned by.

        Merged files go to a new folder first. Then each partition is pointed to its
        new files by one change in the catalog, so that at any moment it shows
        either its old files or its new ones, and a stopped run can be run again.
        Old files stay in the table's folder for readers that still use them.
        """
        rows, name = self.read(table), self.qualified(table)
        needed = F.ceil(F.sum("rows") / file_rows).cast("int")
        split = (rows.groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy(partition).agg(F.count(F.lit(1)).alias("files"), needed.alias("parts"))
                 .where((F.col("files") > F.col("parts")) & F.col(partition).isNotNull()))
        split = stored(split.select(partition, "parts"), "split-partitions")
        merged, folder = split.select(F.col(partition).cast("string")).collect(), work_path(self.spark, table)
        if not merged:
            return 0
        columns = [c for c in rows.columns if c != partition]
        part = F.pmod(F.xxhash64(*columns), F.col("parts"))
        (rows.join(split, partition).withColumn("_part", part).repartition(partition, "_part").select(*rows.columns)
         .write.partitionBy(partition).parquet(folder))
        for (value,) in merged:
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({partition} = '{value}') SET LOCATION '{folder}/{partition}={value}'")
        self.spark.catalog.refreshTable(name)
        log.info("merged the files of %d partitions of %s", len(merged), name)
        return len(merged)

    def replace_load(self, table: str, df: DataFrame, load: str) -> int:
        """Store ``df`` as the rows of one ``load``, creating the table if absent.

        Rows of other loads stay; storing a load again replaces its own rows.
        Returns the number of rows stored.
        """
        named = df.withColumn("load_id", F.lit(load))
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION (load_id = '{load}')")
        return self.append(table, named, ("load_id",))

    def insert_named(self, table: str, df: DataFrame) -> None:
        """Append rows that carry only some of the table's columns; the others get their declared defaults.

        A column that is carried keeps its NULLs.
        """
        names = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"INSERT INTO {self.qualified(table)} ({names}) SELECT {names} FROM {{rows}}", rows=df)

    def write_guarded(self, table: str, df: DataFrame, mode: str) -> None:
        """``if_absent``: only when the table does not exist.
        ``if_empty``: when absent or holding no rows. Otherwise ``WriteRefused``.
        """
        if mode == "if_absent":
            if self.exists(table):
                raise WriteRefused(f"{self.qualified(table)} already exists")
            df.write.mode("errorifexists").format("parquet").saveAsTable(self.qualified(table))
        elif mode == "if_empty":
            if self.exists(table) and not self.read(table).isEmpty():
                raise WriteRefused(f"{self.qualified(table)} is not empty")
            self.append(table, df)
        else:
            raise ValueError(f"unknown guard mode {mode!r}")

    def create_view(self, view: str, df: DataFrame) -> str:
        """Create or replace a named (session) view over ``df``; returns its name."""
        name = self.view_name(view)
        df.createOrReplaceTempView(name)
        return name

    def store_view(self, view: str, text: str) -> None:
        """Create or replace a view that other sessions on this catalog can read by name.

        ``text`` is a query over tables of this namespace. Every reading runs it
        anew, so the view shows the tables' present rows.
        """
        self._within(lambda: self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {text}"))

    def materialize_view(self, view: str, table: str,
                         partition_by: tuple[str, ...] = ()) -> int:
        """Replace ``table`` with the rows of ``view`` (staged); returns the row count."""
        return self.overwrite(table, self.spark.table(self.view_name(view)), partition_by)

    def query(self, text: str, args: dict | None = None) -> DataFrame:
        """Run Spark SQL with this namespace as the default for unqualified names.

        ``args`` binds named parameters (``:name``) safely. The session's
        current namespace is restored afterwards.
        """
        def run() -> DataFrame:
            df = self.spark.sql(text, args or {})
            df.schema  # resolve names while this namespace is current
            return df

        return self._within(run)

    def _within(self, run: Callable[[], DataFrame]) -> DataFrame:
        """What ``run`` returns while this namespace is the current one."""
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.namespace)
        try:
            return run()
        finally:
            self.spark.catalog.setCurrentDatabase(previous)

    def table_columns(self, table: str) -> list[tuple[int, str, str]]:
        """(1-based position, column name, type) of a stored table."""
        fields = self.read(table).schema.fields
        return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]


def observed_rows(seen: Observation) -> int:
    """Rows counted during a write; a plan that turns out empty while it runs reports none."""
    try:
        return int(seen.get["rows"])
    except Py4JJavaError:
        return 0


def _counting(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observed row count, read after the action that runs it."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def _balanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Before a partitioned write, rebalance on the partition columns.

    Adaptive execution then merges small partitions and splits large ones,
    so each storage partition gets a few well-sized files instead of one file
    per task, and one large day never lands whole in a single task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def upsert_rows(target: DataFrame | None, batch: DataFrame, key: str, order_by: list[str],
                columns: list[str]) -> DataFrame:
    """Current state after an upsert: the last batch row per key wins whole.

    ``order_by`` gives input order; the winner of each key is the greatest
    row in that order and overwrites every column of the target row, NULLs
    included. Target rows whose key the batch does not carry stay unchanged.
    The per-key winner is a grouped ``max_by`` (partial aggregation before the
    shuffle), so a key repeated many times never gathers in one task.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c) for c in columns])
    winners = (batch.filter(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.max_by(payload, order).alias("_row"))
               .select("_row.*"))
    if target is None:
        return winners
    kept = target.select(*columns).join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners)


def with_new_ids(batch: DataFrame, start: int, order_by: list[str],
                 id_col: str = "id") -> DataFrame:
    """Number ``batch`` rows start + 1, start + 2, ... in ``order_by`` order.

    Numbering is distributed; see ``assign_ordinals``.
    """
    return assign_ordinals(batch, order_by, id_col, start=start)


def current_max_id(table: DataFrame, id_col: str = "id") -> int:
    """The table's greatest id, or 0 when it is empty (one scalar to the driver)."""
    value = table.agg(F.max(id_col).cast("long")).first()[0]
    return int(value) if value is not None else 0


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns."""
    return reduce(DataFrame.unionByName, frames)
