"""Continuous catalogue ingestion from landed pages.

Pages are read with Structured Streaming in arrival order and each
micro-batch does the batch ingestion's work for its pages:

* the dimension state of each kind is kept with the order key of the item
  that last wrote each id, so a page landing late never overwrites a newer
  one; seeded rows rank below every item;
* a page landed twice (same run and page) is handled once: a registry of seen
  pages, written per batch, excludes pages an earlier batch already took;
* snapshots get ids after the last one of earlier batches;
* skipped pages and items that break a rule are stored with their reasons;
* a batch without pages of a kind leaves that kind's state alone.

Every output of batch ``n`` is written under ``batch=n`` (dimension states
are versioned by batch), so a replayed batch rewrites exactly what it wrote
before and a restart resumes from the checkpoint without loss or duplicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.ordinals import assign_ordinals
from salesloom.operators.normalize import (ITEM_ORDER, article_rows, course_rows,
                                           rule_violations, snapshot_rows)
from salesloom.plans.ingest import ARTICLE_KEY_RULES
from salesloom.schemas import ARTICLES, COURSES, SNAPSHOTS, TableSpec
from salesloom.sinks.tables import observed_rows
from salesloom.sources.pages import explode_items, good_pages, once_per_page, rejected_pages

_ORDER = ["_rank"] + [f"_{c}" for c in ITEM_ORDER]


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches whose write under ``path`` was completed."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return [int(s.getPath().getParent().getName().split("=")[1]) for s in found or []]


class PageIngest:
    """``foreachBatch`` handler routing each page to its kind's dimension and the fact."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, DataFrame],
                 base_url: str, as_of: dt.datetime, base_max_id: int):
        self.spark = spark
        self.root = root
        self.seeds = seeds
        self.base_url = base_url
        self.as_of = as_of
        self.base_max_id = base_max_id

    def _write(self, name: str, df: DataFrame, batch_id: int) -> int:
        """Store ``df`` as what batch ``batch_id`` adds to the output ``name``; returns its row count."""
        seen = Observation()
        (df.observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}"))
        return observed_rows(seen)

    def _read(self, name: str, ddl: str) -> DataFrame:
        """All batches of an output, with their number in ``batch``; empty before the first one."""
        path = f"{self.root}/{name}"
        if not _batches(self.spark, path):
            return self.spark.createDataFrame([], f"{ddl}, batch int")
        return self.spark.read.schema(f"{ddl}, batch int").parquet(path)

    def _state(self, kind: str, spec: TableSpec, before: int | None = None) -> DataFrame:
        """The kind's newest dimension state, of a batch under ``before`` if given; at first the seed."""
        path = f"{self.root}/{kind}_state"
        done = [b for b in _batches(self.spark, path) if before is None or b < before]
        if done:
            return self.spark.read.parquet(f"{path}/batch={max(done)}")
        return self.seeds[kind].select(
            *spec.columns, F.lit(0).alias("_rank"),
            *[F.lit(None).cast(t).alias(f"_{c}") for c, t in
              zip(ITEM_ORDER, ["timestamp", "string", "bigint", "int", "int"])])

    def _unseen(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """``pages`` without those that an earlier batch took.

        Runs arrive roughly in order, so the range of the batch's runs lets the
        scan skip most of the registry by its column statistics.
        """
        first, last = pages.agg(F.min("run_id"), F.max("run_id")).first()
        seen = (self._read("pages", "run_id bigint, page int")
                .filter((F.col("batch") < batch_id) & F.col("run_id").between(first, last)))
        return pages.join(seen.select("run_id", "page"), ["run_id", "page"], "left_anti")

    def _upsert(self, kind: str, spec: TableSpec, rules: TableSpec, rows: DataFrame,
                batch_id: int) -> None:
        checked = rows.withColumn("failed", rule_violations(rules))
        self._write(f"rejected_{kind}_items",
                    checked.filter(F.size("failed") > 0)
                    .select("id", "failed", *[f"_{c}" for c in ITEM_ORDER]), batch_id)
        accepted = checked.filter(F.size("failed") == 0).withColumn("_rank", F.lit(1))
        both = self._state(kind, spec, batch_id).unionByName(accepted.select(*spec.columns, *_ORDER))
        payload = F.struct(*[F.col(c) for c in spec.columns + _ORDER])
        order = F.struct(*[F.col(c) for c in _ORDER])
        merged = both.groupBy("id").agg(F.max_by(payload, order).alias("_row")).select("_row.*")
        self._write(f"{kind}_state", merged, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write("rejected_pages", rejected_pages(batch), batch_id)
        # Not cached: each step parses only the pages it needs, and bodies are far larger in memory than in files.
        fresh = self._unseen(once_per_page(good_pages(batch)), batch_id)
        kinds = {row["kind"] for row in fresh.select("kind").distinct().collect()}
        keep = tuple(ITEM_ORDER)
        if "course" in kinds:
            courses = explode_items(fresh, "course")
            self._upsert("course", COURSES, COURSES,
                         course_rows(courses, self.base_url, self.as_of, keep), batch_id)
            self._append_snapshots(snapshot_rows(courses, self.as_of), batch_id)
        if "article" in kinds:
            self._upsert("article", ARTICLES, ARTICLE_KEY_RULES,
                         article_rows(explode_items(fresh, "article"), self.base_url, self.as_of, keep),
                         batch_id)
        self._write("pages", fresh.select("run_id", "page"), batch_id)

    def _append_snapshots(self, rows: DataFrame, batch_id: int) -> None:
        """Number the batch's snapshots after the last id that an earlier batch wrote down."""
        earlier = self._read("last_ids", "last_id bigint").filter(F.col("batch") < batch_id)
        start = earlier.agg(F.max("last_id")).first()[0] or self.base_max_id
        numbered = assign_ordinals(rows, ITEM_ORDER, "id", start=start)
        added = self._write("snapshots", numbered.select(*SNAPSHOTS.columns), batch_id)
        self._write("last_ids", self.spark.range(1).select(F.lit(start + added).cast("long").alias("last_id")),
                    batch_id)

    def dimension(self, kind: str, spec: TableSpec) -> DataFrame:
        """The latest committed dimension state of ``kind``; the seed before any page of it."""
        return self._state(kind, spec).select(*spec.columns)

    def snapshots(self) -> DataFrame:
        """All snapshots appended so far."""
        return self._read("snapshots", SNAPSHOTS.ddl()).select(*SNAPSHOTS.columns)

    def rejected_pages(self) -> DataFrame:
        """Landed pages that were skipped for their status."""
        return self._read("rejected_pages", "page_id bigint, run_id bigint, kind string, category string, "
                                            "page int, status_code int").drop("batch")


def run_page_ingest(spark: SparkSession, landing_path: str, page_schema, work_path: str,
                    seeds: dict[str, DataFrame], base_url: str, as_of: dt.datetime,
                    base_max_id: int, files_per_batch: int = 1) -> PageIngest:
    """Drain the page files under ``landing_path`` in arrival order; return the handler."""
    handler = PageIngest(spark, work_path, seeds, base_url, as_of, base_max_id)
    stream = (spark.readStream.schema(page_schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_path))
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{work_path}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return handler
