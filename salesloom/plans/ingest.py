"""Catalogue ingestion: landed pages to the dimensions and the snapshot fact.

For each kind, status-200 pages are kept (others are reported), a page landed
twice counts once, items are unnested and normalised, rows breaking the
table's rules are quarantined with their reasons, and the dimension is
upserted (last item in capture order wins, every column overwritten) through a
staged replace. Course items also append one sales snapshot each.

Snapshot appends are replay-safe: the fact is partitioned by capture day and
by ``load_id`` (the run's name), and an append overwrites only its own
``load_id`` partitions, so rerunning a stopped job leaves no duplicates.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesloom.functions.columns import utc_date
from salesloom.operators.normalize import (ITEM_ORDER, article_rows, course_rows,
                                           rule_violations, snapshot_rows)
from salesloom.schemas import ARTICLES, COURSES, SNAPSHOTS, TableSpec
from salesloom.sinks.tables import (Warehouse, current_max_id, observed_rows, upsert_rows,
                                    with_new_ids)
from salesloom.sources.pages import explode_items, good_pages, once_per_page, rejected_pages

log = logging.getLogger(__name__)

FACT_COLUMNS = SNAPSHOTS.columns

# Article items are rejected only for a missing or over-long id.
ARTICLE_KEY_RULES = dataclasses.replace(ARTICLES, max_lengths={"id": 50})


@dataclass
class IngestResult:
    dimension_rows: int
    rejected_pages: int
    quarantined_items: int
    snapshots_appended: int = 0


def batch_name(rows: DataFrame, key: str) -> str:
    """Name of a batch of rows, a digest of their keys: the same rows always share it."""
    digest = rows.agg(F.bit_xor(F.xxhash64(key))).first()[0] or 0
    return f"{digest & (1 << 64) - 1:016x}"


def load_id(as_of: dt.datetime, pages: DataFrame) -> str:
    """Name of one ingestion run: its stamp and a digest of the page ids it reads.

    The same pages under the same stamp are a replay and share the name; other
    pages never do, even when two runs have one stamp.
    """
    return f"{as_of:%Y%m%dT%H%M%S}-{batch_name(pages, 'page_id')}"


def landed_items(pages: DataFrame, kind: str) -> DataFrame:
    """Unnested items of the kind's status-200 pages, each (run, page) once."""
    return explode_items(once_per_page(good_pages(pages, kind)), kind)


def _report_rejects(store: Warehouse, pages: DataFrame, kind: str, run: str) -> int:
    rejected = rejected_pages(pages, kind)
    n = store.replace_load(f"rejected_{kind}_pages", rejected, run)
    log.info("%s: %d non-200 pages skipped", kind, n)
    return n


class RejectedItems(ValueError):
    """Strict ingestion found items that break the table's rules; nothing was written."""


def upsert_dimension(store: Warehouse, table: str, spec: TableSpec, rows: DataFrame,
                     rules: TableSpec, run: str, strict: bool = False) -> tuple[int, int]:
    """Quarantine rule breakers, then upsert the rest into ``table`` (staged).

    With ``strict``, any rule breaker stops the job before anything is written.
    """
    checked = rows.withColumn("failed", rule_violations(rules))
    bad = checked.filter(F.size("failed") > 0)
    if strict:
        sample = bad.select("id", "failed").limit(5).collect()
        if sample:
            raise RejectedItems(f"{table}: items break declared rules, e.g. {sample}")
    quarantined = store.replace_load(f"quarantine_{table}", bad, run)
    good = checked.filter(F.size("failed") == 0).drop("failed")
    current = store.read(table) if store.exists(table) else None
    merged = upsert_rows(current, good, "id", [f"_{c}" for c in ITEM_ORDER], spec.columns)
    rows_after = store.overwrite(table, merged.select(*spec.columns))
    return rows_after, quarantined


def append_snapshots(store: Warehouse, snapshots: DataFrame, run: str,
                     base_max_id: int = 0, table: str = "course_snapshots") -> int:
    """Append snapshot rows with ids after the current maximum, replay-safe.

    ``snapshots`` carries the item order columns; ids follow that order. The
    maximum is taken over ``base_max_id`` and the stored fact without this
    run's own ``load_id``, so a rerun assigns the same ids.
    """
    start = base_max_id
    if store.exists(table):
        start = max(start, current_max_id(store.read(table).filter(F.col("load_id") != run)))
    numbered = with_new_ids(snapshots, start, ITEM_ORDER)
    out = numbered.select(*FACT_COLUMNS, utc_date("captured_at").alias("captured_date"),
                          F.lit(run).alias("load_id"))
    if not store.exists(table):
        store.spark.sql(
            f"CREATE TABLE {store.qualified(table)} ({SNAPSHOTS.ddl()}, "
            "`captured_date` date, `load_id` string) USING parquet "
            "OPTIONS ('partitionOverwriteMode' = 'dynamic') "
            "PARTITIONED BY (captured_date, load_id)")
    seen = Observation()
    counted = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.insertInto(store.qualified(table), overwrite=True)
    n = observed_rows(seen)
    log.info("appended %d snapshots under load %s", n, run)
    return n


def ingest_courses(store: Warehouse, pages: DataFrame, base_url: str, as_of: dt.datetime,
                   base_max_id: int = 0, with_snapshots: bool = True,
                   strict: bool = False) -> IngestResult:
    """Course pages to the course dimension and (optionally) the snapshot fact."""
    run = load_id(as_of, pages)
    rejected = _report_rejects(store, pages, "course", run)
    items = landed_items(pages, "course").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = course_rows(items, base_url, as_of, keep=tuple(ITEM_ORDER))
        dim_rows, quarantined = upsert_dimension(store, "courses", COURSES, rows, COURSES,
                                                 run, strict)
        appended = append_snapshots(store, snapshot_rows(items, as_of), run, base_max_id) \
            if with_snapshots else 0
    finally:
        items.unpersist()
    return IngestResult(dim_rows, rejected, quarantined, appended)


def ingest_articles(store: Warehouse, pages: DataFrame, base_url: str,
                    as_of: dt.datetime) -> IngestResult:
    """Article pages to the article dimension."""
    run = load_id(as_of, pages)
    rejected = _report_rejects(store, pages, "article", run)
    items = landed_items(pages, "article").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = article_rows(items, base_url, as_of, keep=tuple(ITEM_ORDER))
        dim_rows, quarantined = upsert_dimension(store, "articles", ARTICLES, rows,
                                                 ARTICLE_KEY_RULES, run)
    finally:
        items.unpersist()
    return IngestResult(dim_rows, rejected, quarantined)


def seed_table(store: Warehouse, table: str, rows: DataFrame) -> None:
    """Load a table's current state into a store that lacks it; a table already there is kept."""
    if not store.exists(table):
        store.overwrite(table, rows)
